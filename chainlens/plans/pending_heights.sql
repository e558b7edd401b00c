bounds AS (
    SELECT (SELECT max(height) FROM stored_blocks) AS latest, (SELECT max(height) FROM block_docs) AS tip
),
SELECT CAST(unnest(generate_series(latest + 1, least(tip, 1000000000, latest + 10000))) AS BIGINT) AS height
FROM bounds WHERE latest + 1 <= least(tip, 1000000000, latest + 10000)
