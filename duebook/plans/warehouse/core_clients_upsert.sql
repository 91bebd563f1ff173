-- Core clients after the upsert, and how each differs from the export.
WITH sound_clients AS (
    SELECT * FROM borrower_feed
    WHERE client_id IS NOT NULL AND fio IS NOT NULL AND passport IS NOT NULL
        AND birth_date IS NOT NULL AND income IS NOT NULL
        AND gender IN ('Мужчина', 'Женщина')
        AND education IN ('Начальное', 'Среднее', 'Высшее', 'Два высших')
        AND job_type IN ('Работает по найму', 'ИП', 'Самозанятый', 'Безработный')
        AND (family_status IS NULL OR family_status IN ('В браке', 'Не в браке'))
),
all_clients AS (
    SELECT * FROM borrowers ANTI JOIN sound_clients USING (client_id)
    UNION ALL
    SELECT * EXCLUDE (row_id, batch_no) FROM sound_clients
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY batch_no DESC, row_id DESC) = 1
),
unchanged AS (SELECT * FROM all_clients INTERSECT SELECT * FROM borrowers)
SELECT *,
    CASE
        WHEN client_id IN (SELECT client_id FROM unchanged) THEN 'unchanged'
        WHEN client_id IN (SELECT client_id FROM borrowers) THEN 'updated'
        ELSE 'inserted'
    END AS change_kind
FROM all_clients
