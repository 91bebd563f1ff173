-- Each branch's deliveries, and which can be loaded without skipping one.
WITH named AS (
    SELECT *, split_part(file_name, '_', 1) AS entity,
        try_cast(regexp_extract(file_name, '[0-9]+') AS INT) AS batch_no
    FROM inbox_files
    WHERE regexp_full_match(file_name, '(clients|loans|payments)_[0-9]{1,9}\.json')
),
batches AS (
    SELECT branch_id, batch_no, count(*) AS file_count, count(DISTINCT entity) = 3 AS complete
    FROM named
    GROUP BY ALL
)
SELECT *,
    batch_no >= 1 AND batch_no = (
        SELECT count(*) FROM batches
        WHERE branch_id = own.branch_id AND batch_no BETWEEN 1 AND own.batch_no AND complete
    ) AS loadable,
    (SELECT max(batch_no) FROM named WHERE branch_id = own.branch_id AND entity = 'clients')
        AS last_client_batch
FROM batches own
