-- Keys that come more than once within a delivery.
WITH keyed AS (
    SELECT 'client_id' AS rule_name, batch_no, row_id, client_id::TEXT AS key_text,
        json_array(*COLUMNS(* EXCLUDE (row_id))) AS version
    FROM borrower_feed
    UNION ALL
    SELECT 'passport', batch_no, row_id, passport, json_array(*COLUMNS(* EXCLUDE (row_id)))
    FROM borrower_feed
    UNION ALL
    SELECT 'loan', batch_no, row_id, client_id || '|' || loan_name,
        json_array(*COLUMNS(* EXCLUDE (row_id)))
    FROM loan_feed
    UNION ALL
    SELECT 'payment', batch_no, row_id, client_id || '|' || loan_name || '|' || payment_number,
        json_array(*COLUMNS(* EXCLUDE (row_id)))
    FROM payment_feed
)
SELECT rule_name, batch_no, key_text, count(*) AS row_count,
    count(DISTINCT version) AS version_count, min(row_id) AS first_row_id
FROM keyed
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
