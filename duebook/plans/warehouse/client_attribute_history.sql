-- Each client's versions across deliveries.
WITH sound_clients AS (
    SELECT * FROM borrower_feed
    WHERE client_id IS NOT NULL AND fio IS NOT NULL AND passport IS NOT NULL
        AND birth_date IS NOT NULL AND income IS NOT NULL
        AND gender IN ('Мужчина', 'Женщина')
        AND education IN ('Начальное', 'Среднее', 'Высшее', 'Два высших')
        AND job_type IN ('Работает по найму', 'ИП', 'Самозанятый', 'Безработный')
        AND (family_status IS NULL OR family_status IN ('В браке', 'Не в браке'))
),
per_batch AS (
    SELECT *, json_array(*COLUMNS(* EXCLUDE (row_id, batch_no))) AS version
    FROM sound_clients
    QUALIFY row_id = max(row_id) OVER (PARTITION BY client_id, batch_no)
),
starts AS (
    SELECT * FROM per_batch
    QUALIFY version IS DISTINCT FROM lag(version) OVER (PARTITION BY client_id ORDER BY batch_no)
)
SELECT client_id, fio, passport, gender, birth_date, education, count_of_children, job_type,
    region, family_status, address, phone, income,
    (row_number() OVER client)::INT AS version_no,
    batch_no AS from_batch,
    lead(batch_no) OVER client AS to_batch
FROM starts
WINDOW client AS (PARTITION BY client_id ORDER BY batch_no)
