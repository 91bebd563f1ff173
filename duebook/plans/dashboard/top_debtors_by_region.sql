-- The ten clients with the largest shortfall in each region.
WITH facts AS (
    SELECT *, payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status
    FROM payments
    JOIN loans USING (client_id, loan_name)
    JOIN borrowers USING (client_id)
),
debtors AS (
    SELECT coalesce(region, '(unknown)') AS region, client_id, fio,
        sum(greatest(paid_amount::BIGINT - paid_fact_amount, 0))::BIGINT AS shortfall
    FROM facts
    GROUP BY ALL
)
SELECT region,
    (row_number() OVER (PARTITION BY region ORDER BY shortfall DESC, client_id))::INT AS place,
    client_id, fio, shortfall,
    (sum(shortfall) OVER (PARTITION BY region))::BIGINT AS region_shortfall
FROM debtors
WHERE shortfall > 0
QUALIFY place <= 10
