-- The overdue rate for each value of each client attribute.
WITH facts AS (
    SELECT *, payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status
    FROM payments
    JOIN loans USING (client_id, loan_name)
    JOIN borrowers USING (client_id)
),
clients AS (
    SELECT client_id, count(*) AS paid, count(*) FILTER (status) AS overdue FROM facts GROUP BY ALL
),
listed AS (
    SELECT paid, overdue,
        unnest(['gender', 'education', 'count_of_children', 'job_type', 'region', 'family_status'])
            AS attribute,
        unnest([gender, education, count_of_children::TEXT, job_type, region, family_status])
            AS value
    FROM clients JOIN borrowers USING (client_id)
)
SELECT attribute, coalesce(value, '(unknown)') AS attribute_value, count(*) AS client_count,
    sum(paid)::BIGINT AS payment_count,
    sum(overdue)::BIGINT AS overdue_count,
    overdue_count / payment_count AS overdue_rate,
    avg(overdue / paid) AS mean_client_rate,
    overdue_rate / (SELECT nullif(avg(status::INT), 0) FROM facts) AS lift
FROM listed
GROUP BY 1, 2
