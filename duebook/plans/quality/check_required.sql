-- The nulls in every delivered column.
WITH cells AS (
    SELECT 'borrower_feed' AS feed, *
    FROM (SELECT batch_no, COLUMNS(* EXCLUDE (row_id, batch_no)) IS NULL FROM borrower_feed)
    UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE (batch_no))))
    UNION ALL
    SELECT 'loan_feed' AS feed, *
    FROM (SELECT batch_no, COLUMNS(* EXCLUDE (row_id, batch_no)) IS NULL FROM loan_feed)
    UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE (batch_no))))
    UNION ALL
    SELECT 'payment_feed' AS feed, *
    FROM (SELECT batch_no, COLUMNS(* EXCLUDE (row_id, batch_no)) IS NULL FROM payment_feed)
    UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE (batch_no))))
)
SELECT feed, batch_no, column_name, count(*) AS row_count, count(*) FILTER (is_null) AS null_count,
    column_name NOT IN ('count_of_children', 'region', 'family_status', 'address', 'phone')
        AS is_required,
    NOT (is_required AND null_count > 0) AS passed
FROM cells
GROUP BY feed, batch_no, column_name
