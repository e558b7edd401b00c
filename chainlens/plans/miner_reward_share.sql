miner_totals AS (
    SELECT miner, count(*) AS blocks, CAST(sum(rewards) AS DECIMAL(28, 8)) AS rewards,
        CAST(sum(rewards) * 100000000 AS HUGEINT) AS x
    FROM monitor_blocks GROUP BY miner
),
grand AS (SELECT sum(x) AS s FROM miner_totals),
divided AS (
    SELECT m.*, g.s, (100 * x) // nullif(g.s, 0) AS q, (100 * x) % nullif(g.s, 0) AS r
    FROM miner_totals m, grand g
),
SELECT miner, blocks, rewards,
    CAST(q + CASE WHEN 2 * r > s OR (2 * r = s AND q % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100 AS share
FROM divided
