session_starts AS (
    SELECT *, coalesce(time - lag(time) OVER w >= 3600, true) AS starts
    FROM feed_first WINDOW w AS (PARTITION BY miner ORDER BY time, hash)
),
session_numbers AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY miner ORDER BY time, hash) AS k FROM session_starts
),
SELECT miner, min(time) AS start_time, max(time) AS end_time, count(*) AS blocks, CAST(sum(rewards) AS DECIMAL(28, 8)) AS rewards
FROM session_numbers GROUP BY miner, k
