-- Concentration figures per window from a CTE `wt` with window_start,
-- window_end, miner, reward_sum, time_sum and blocks.
wt_ranked AS (
    SELECT *, CAST(reward_sum * 100000000 AS HUGEINT) AS x,
        row_number() OVER (PARTITION BY window_start ORDER BY reward_sum, miner) AS i
    FROM wt
),
wt_agg AS (
    SELECT window_start, window_end, count(*) AS n, sum(x) AS s, sum(i * x) AS a, max(x) AS xmax,
        sum(time_sum) AS ts, sum(blocks) AS b, arg_max(miner, i) AS top_miner, max(reward_sum) AS top_reward
    FROM wt_ranked GROUP BY window_start, window_end
),
wt_parts AS (
    SELECT *, 2 * a - (n + 1) * s AS gnum, n * s AS gden FROM wt_agg
),
wt_div AS (
    SELECT *,
        (100 * gnum) // nullif(gden, 0) AS gq, (100 * gnum) % nullif(gden, 0) AS gr,
        (100 * xmax) // nullif(s, 0) AS mq, (100 * xmax) % nullif(s, 0) AS mr
    FROM wt_parts
),
metrics AS (
    SELECT window_start, window_end,
        CAST((ts - ((ts % b) + b) % b) // b AS BIGINT) AS time,
        CAST(gq + CASE WHEN 2 * gr > gden OR (2 * gr = gden AND gq % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100 AS gini_index,
        CAST(gnum AS DOUBLE) / nullif(CAST(gden AS DOUBLE), 0) AS gini_exact,
        CAST(mq + CASE WHEN 2 * mr > s OR (2 * mr = s AND mq % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100 AS max_hash_rate,
        CAST(xmax AS DOUBLE) / nullif(CAST(s AS DOUBLE), 0) AS share_exact,
        CAST(n AS BIGINT) AS miners, CAST(b AS BIGINT) AS blocks, top_miner,
        CAST(top_reward AS DECIMAL(28, 8)) AS top_reward, xmax, s
    FROM wt_div
),
