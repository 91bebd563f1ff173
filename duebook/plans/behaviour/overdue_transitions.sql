-- Moves between payment states from one instalment to the next, by year.
WITH states AS (
    SELECT *,
        CASE
            WHEN payment_fact_date > payment_date AND paid_fact_amount < paid_amount THEN 'both'
            WHEN payment_fact_date > payment_date THEN 'late'
            WHEN paid_fact_amount < paid_amount THEN 'short'
            ELSE 'on_time'
        END AS state
    FROM payments JOIN loans USING (client_id, loan_name)
),
moves AS (
    SELECT year(later.payment_date)::INT AS year, earlier.state AS from_state,
        later.state AS to_state, count(*) AS transition_count
    FROM states earlier JOIN states later USING (client_id, loan_name)
    WHERE later.payment_number = earlier.payment_number::INT + 1
    GROUP BY ALL
)
SELECT *, transition_count / sum(transition_count) OVER (PARTITION BY year, from_state) AS share
FROM moves
