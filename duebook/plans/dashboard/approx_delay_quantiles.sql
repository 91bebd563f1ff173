-- Percentiles of the delay of late payments by year and loan size.
WITH groups AS (
    SELECT year(payment_date)::INT AS year,
        CASE
            WHEN loan_amount < 50000 THEN 'До 50 000'
            WHEN loan_amount < 100000 THEN 'До 100 000'
            WHEN loan_amount < 500000 THEN 'До 500 000'
            ELSE 'От 500 000'
        END AS loan_amount_bucket,
        list_sort(list((payment_fact_date::DATE - payment_date::DATE)::INT)) AS delays
    FROM payments
    JOIN loans USING (client_id, loan_name)
    WHERE payment_fact_date > payment_date
    GROUP BY ALL
)
SELECT year, loan_amount_bucket, len(delays) AS late_count, delays[-1] AS max_days,
    delays[(50 * late_count + 99) // 100] AS p50_days,
    delays[(90 * late_count + 99) // 100] AS p90_days,
    delays[(99 * late_count + 99) // 100] AS p99_days
FROM groups
