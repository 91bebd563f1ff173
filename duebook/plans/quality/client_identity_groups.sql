-- Client ids grouped through chains of shared passports.
WITH RECURSIVE pairs AS (
    SELECT client_id, passport FROM borrowers
    UNION
    SELECT client_id, passport FROM borrower_feed WHERE client_id IS NOT NULL AND passport IS NOT NULL
),
lowest AS (SELECT passport, min(client_id) AS origin FROM pairs GROUP BY passport),
steps AS (
    SELECT DISTINCT near.passport, far.passport AS next_passport
    FROM pairs near JOIN pairs far USING (client_id)
),
reached AS (
    SELECT passport, origin FROM lowest
    UNION
    SELECT next_passport, origin FROM reached JOIN steps USING (passport)
),
members AS (
    SELECT client_id, passport, group_id
    FROM pairs JOIN (SELECT passport, min(origin) AS group_id FROM reached GROUP BY ALL) USING (passport)
),
sizes AS (
    SELECT group_id, count(DISTINCT client_id) AS group_ids, count(DISTINCT passport) AS group_passports
    FROM members
    GROUP BY group_id
)
SELECT DISTINCT client_id, group_id, group_ids, group_passports FROM members JOIN sizes USING (group_id)
