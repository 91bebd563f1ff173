-- Per due month, the overdue payments that got a notice.
WITH overdue AS (
    SELECT payment_date, greatest(paid_amount::BIGINT - paid_fact_amount, 0) AS shortfall,
        count(notice_id) AS attempts, min(sent_at) FILTER (outcome = 'delivered') AS notified_at
    FROM payments
    JOIN loans USING (client_id, loan_name)
    JOIN borrowers USING (client_id)
    LEFT JOIN notices USING (client_id, loan_name, payment_number)
    WHERE payment_fact_date > payment_date OR paid_fact_amount < paid_amount
    GROUP BY client_id, loan_name, payment_number, payment_date, shortfall
)
SELECT date_trunc('month', payment_date)::DATE AS period,
    count(*) AS overdue_count,
    count(*) FILTER (attempts > 0) AS attempted_count,
    count(notified_at) AS notified_count,
    avg(notified_at::DATE - payment_date::DATE) AS mean_days_to_notice,
    coalesce(sum(shortfall) FILTER (notified_at IS NULL), 0)::BIGINT AS unnotified_shortfall,
    ((20000 * notified_count + overdue_count) // (2 * overdue_count) * 0.01)::DECIMAL(5, 2)
        AS pct_notified
FROM overdue
GROUP BY period
