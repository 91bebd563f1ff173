WITH spellings AS (
    SELECT region, count(*) AS client_count,
        translate(
            regexp_replace(lower(region), '[^\p{L}\p{N}]', '', 'g'),
            'abcehkmoptxyйё', 'авсенкмортхуие'
        ) AS folded
    FROM borrowers
    GROUP BY region
)
SELECT region, client_count,
    first_value(region) OVER by_use AS usual_spelling,
    first_value(client_count) OVER by_use AS usual_count
FROM spellings
WHERE folded != ''
WINDOW by_use AS (PARTITION BY folded ORDER BY client_count DESC, region DESC)
QUALIFY region != usual_spelling
