-- The share of debtors in each common combination of up to three attribute values.
WITH facts AS (
    SELECT *, payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status
    FROM payments
    JOIN loans USING (client_id, loan_name)
    JOIN borrowers USING (client_id)
),
clients AS (
    SELECT client_id, count(*) FILTER (status) * 10 > count(*) AS is_debtor FROM facts GROUP BY ALL
),
items AS (
    SELECT client_id, place, attribute || '=' || value AS item
    FROM (
        SELECT client_id, unnest(range(6)) AS place,
            unnest(['gender', 'education', 'count_of_children', 'job_type', 'region', 'family_status'])
                AS attribute,
            unnest([gender, education, count_of_children::TEXT, job_type, region, family_status])
                AS value
        FROM borrowers
    )
    WHERE value IS NOT NULL
),
types AS (
    SELECT client_id, [item] AS items FROM items
    UNION ALL
    SELECT client_id, [a.item, b.item]
    FROM items a JOIN items b USING (client_id)
    WHERE a.place < b.place
    UNION ALL
    SELECT client_id, [a.item, b.item, c.item]
    FROM items a JOIN items b USING (client_id) JOIN items c USING (client_id)
    WHERE a.place < b.place AND b.place < c.place
)
SELECT array_to_string(items, '; ') AS client_type, len(items)::INT AS attribute_count,
    count(*) AS client_count,
    count(*) FILTER (is_debtor) AS debtor_count,
    avg(is_debtor::INT) / (SELECT nullif(avg(is_debtor::INT), 0) FROM clients) AS lift
FROM types JOIN clients USING (client_id)
GROUP BY items
HAVING count(*) * 100 >= (SELECT count(*) FROM clients)
