-- Per client column, the mart rows whose value differs from the client's current one.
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
compared AS (
    SELECT client_id, payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status,
        was.fio IS DISTINCT FROM latest.fio AS fio,
        was.passport IS DISTINCT FROM latest.passport AS passport,
        was.gender IS DISTINCT FROM latest.gender AS gender,
        was.birth_date IS DISTINCT FROM latest.birth_date AS birth_date,
        was.education IS DISTINCT FROM latest.education AS education,
        was.count_of_children IS DISTINCT FROM latest.count_of_children AS count_of_children,
        was.job_type IS DISTINCT FROM latest.job_type AS job_type,
        was.region IS DISTINCT FROM latest.region AS region,
        was.family_status IS DISTINCT FROM latest.family_status AS family_status,
        was.income IS DISTINCT FROM latest.income AS income
    FROM payments
    JOIN loans USING (client_id, loan_name)
    JOIN borrowers was USING (client_id)
    JOIN all_clients latest USING (client_id)
)
SELECT column_name,
    count(DISTINCT client_id) FILTER (stale) AS changed_clients,
    count(*) AS mart_rows,
    count(*) FILTER (stale) AS stale_rows,
    count(*) FILTER (stale AND status) AS stale_overdue_rows,
    ((20000 * stale_rows + mart_rows) // (2 * mart_rows) * 0.01)::DECIMAL(5, 2) AS pct_stale
FROM (UNPIVOT compared ON COLUMNS(* EXCLUDE (client_id, status)) INTO NAME column_name VALUE stale)
GROUP BY column_name
