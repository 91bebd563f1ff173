-- Chi-square and Cramér's V between each client attribute and overdue payments.
WITH facts AS (
    SELECT *, payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status
    FROM payments
    JOIN loans USING (client_id, loan_name)
    JOIN borrowers USING (client_id)
),
listed AS (
    SELECT status,
        unnest(['gender', 'education', 'count_of_children', 'job_type', 'region', 'family_status'])
            AS attribute,
        unnest([gender, education, count_of_children::TEXT, job_type, region, family_status])
            AS value
    FROM facts
),
counts AS (
    SELECT attribute, value, count(*) AS n, count(*) FILTER (status) AS overdue,
        count(*) FILTER (NOT status) AS punctual,
        count(*) * (SELECT avg(status::INT) FROM facts) AS expected
    FROM listed
    GROUP BY attribute, value
),
attributes AS (
    SELECT unnest(['gender', 'education', 'count_of_children', 'job_type', 'region', 'family_status'])
        AS attribute
)
SELECT attribute, count(n) AS value_count, coalesce(sum(n), 0)::BIGINT AS payment_count,
    CASE WHEN value_count > 1 AND sum(overdue) > 0 AND sum(punctual) > 0 THEN
        sum((overdue - expected) ^ 2 / expected + (punctual - (n - expected)) ^ 2 / (n - expected))
    END AS chi_square,
    sqrt(chi_square / payment_count) AS cramers_v
FROM attributes LEFT JOIN counts USING (attribute)
GROUP BY attribute
