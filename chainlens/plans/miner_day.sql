-- Per (UTC day, miner) reward totals in 1e-8 units.
miner_day AS (
    SELECT DATE '1970-01-01' + CAST(floor(time / 86400.0) AS INTEGER) AS day, miner,
        CAST(sum(rewards) * 100000000 AS HUGEINT) AS x
    FROM monitor_blocks GROUP BY 1, 2
),
