-- Staged clients after upserting every batch by passport.
WITH sound_clients AS (
    SELECT * FROM borrower_feed
    WHERE client_id IS NOT NULL AND fio IS NOT NULL AND passport IS NOT NULL
        AND birth_date IS NOT NULL AND income IS NOT NULL
        AND gender IN ('Мужчина', 'Женщина')
        AND education IN ('Начальное', 'Среднее', 'Высшее', 'Два высших')
        AND job_type IN ('Работает по найму', 'ИП', 'Самозанятый', 'Безработный')
        AND (family_status IS NULL OR family_status IN ('В браке', 'Не в браке'))
),
accepted AS (
    SELECT * FROM sound_clients QUALIFY count(*) OVER (PARTITION BY batch_no, passport) = 1
),
staged AS (SELECT * FROM accepted QUALIFY batch_no = max(batch_no) OVER (PARTITION BY passport))
SELECT client_id, fio, passport, gender, birth_date, education, count_of_children, job_type,
    region, family_status, address, phone, income,
    'clients_' || batch_no || '.json' AS file_name,
    count(*) OVER (PARTITION BY client_id) > 1 AS id_conflict
FROM staged
