-- Each arm's recovery and its gain over no notice, in all and by job type.
WITH cases AS (
    SELECT DISTINCT case_id, client_id, channel, IF(channel = 'none', 0, delay_days) AS delay_days,
        sent_at, coalesce(paid_day - due_day <= 14, false) AS recovered
    FROM notice_trial t
    WHERE (channel = 'none' OR channel IN ('sms', 'push', 'email') AND t.delay_days IN (1, 3, 7))
        AND (paid_day IS NULL OR paid_day > due_day)
),
arms AS (
    SELECT dimension, dimension_value, channel, delay_days, count(*) AS case_count,
        count(sent_at) AS sent_count, count(*) FILTER (recovered) AS recovered_count,
        avg(recovered::INT) AS recovery_rate
    FROM (
        SELECT 'all' AS dimension, 'all' AS dimension_value, * FROM cases
        UNION ALL
        SELECT 'job_type', job_type, cases.* FROM cases JOIN borrowers USING (client_id)
    )
    GROUP BY ALL
)
SELECT a.*, a.recovery_rate - c.recovery_rate AS gain,
    sqrt(
        a.recovery_rate * (1 - a.recovery_rate) / a.case_count
        + c.recovery_rate * (1 - c.recovery_rate) / c.case_count
    ) AS std_error
FROM arms a
LEFT JOIN arms c
    ON (c.dimension, c.dimension_value) = (a.dimension, a.dimension_value)
    AND c.channel = 'none' AND a.channel != 'none'
