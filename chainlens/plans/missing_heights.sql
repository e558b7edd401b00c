bounds AS (
    SELECT (SELECT min(height) FROM stored_blocks) AS lo, (SELECT max(height) FROM block_docs) AS hi
),
all_heights AS (
    SELECT CAST(unnest(generate_series(lo, hi)) AS BIGINT) AS height FROM bounds WHERE lo <= hi
),
SELECT height FROM all_heights
WHERE height NOT IN (SELECT height FROM stored_blocks) AND height NOT IN (SELECT height FROM block_docs)
