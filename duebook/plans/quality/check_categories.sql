-- Delivered category values outside the allowed lists.
WITH offences AS (
    SELECT batch_no, row_id, 'gender' AS column_name, gender AS bad_value FROM borrower_feed
    WHERE gender NOT IN ('Мужчина', 'Женщина')
    UNION ALL
    SELECT batch_no, row_id, 'education', education FROM borrower_feed
    WHERE education NOT IN ('Начальное', 'Среднее', 'Высшее', 'Два высших')
    UNION ALL
    SELECT batch_no, row_id, 'job_type', job_type FROM borrower_feed
    WHERE job_type NOT IN ('Работает по найму', 'ИП', 'Самозанятый', 'Безработный')
    UNION ALL
    SELECT batch_no, row_id, 'family_status', family_status FROM borrower_feed
    WHERE family_status NOT IN ('В браке', 'Не в браке')
)
SELECT batch_no, column_name, bad_value, count(*) AS row_count, min(row_id) AS first_row_id
FROM offences
GROUP BY ALL
