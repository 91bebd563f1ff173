-- The keys that are new, the same, changed or dropped since the delivery before.
WITH keyed AS (
    SELECT 'borrower_feed' AS feed, batch_no, row_id, client_id::TEXT AS key_text,
        json_array(*COLUMNS(* EXCLUDE (row_id, batch_no))) AS version
    FROM borrower_feed
    UNION ALL
    SELECT 'loan_feed', batch_no, row_id, client_id || '|' || loan_name,
        json_array(*COLUMNS(* EXCLUDE (row_id, batch_no)))
    FROM loan_feed
    UNION ALL
    SELECT 'payment_feed', batch_no, row_id, client_id || '|' || loan_name || '|' || payment_number,
        json_array(*COLUMNS(* EXCLUDE (row_id, batch_no)))
    FROM payment_feed
),
here AS (
    SELECT feed, batch_no, key_text, arg_min(version, row_id) AS version
    FROM keyed
    WHERE key_text IS NOT NULL
    GROUP BY ALL
),
batches AS (
    SELECT *, lead(batch_no) OVER (PARTITION BY feed ORDER BY batch_no) AS next_no
    FROM (SELECT DISTINCT feed, batch_no FROM here)
),
there AS (
    SELECT feed, next_no AS batch_no, key_text, version
    FROM here JOIN batches USING (feed, batch_no)
    WHERE next_no IS NOT NULL
)
SELECT feed, batch_no,
    count(*) FILTER (there.version IS NULL) AS new_keys,
    count(*) FILTER (here.version = there.version) AS same_keys,
    count(*) FILTER (here.version <> there.version) AS changed_keys,
    count(*) FILTER (here.version IS NULL) AS dropped_keys
FROM here FULL JOIN there USING (feed, batch_no, key_text)
GROUP BY ALL
