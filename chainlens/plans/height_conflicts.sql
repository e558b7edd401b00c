all_blocks AS (
    SELECT hash, height, time, 'docs' AS source FROM blocks
    UNION ALL
    SELECT hash, height, time, 'stored' AS source FROM stored_blocks WHERE hash NOT IN (SELECT hash FROM blocks)
),
counted AS (SELECT *, count(*) OVER (PARTITION BY height) AS c FROM all_blocks),
SELECT height, hash, time, source, CAST(c AS INTEGER) AS competitors FROM counted WHERE c >= 2
