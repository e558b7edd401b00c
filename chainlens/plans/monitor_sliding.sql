-- then: window_metrics
wt AS (
    SELECT time - ((time % 1200) + 1200) % 1200 - 1200 * k AS window_start,
        time - ((time % 1200) + 1200) % 1200 - 1200 * k + 3600 AS window_end,
        miner, CAST(sum(rewards) AS DECIMAL(28, 8)) AS reward_sum, sum(time) AS time_sum, count(*) AS blocks
    FROM monitor_blocks, range(0, 3) AS r(k) GROUP BY ALL
),
SELECT window_start, window_end, time, gini_index, max_hash_rate, miners, blocks FROM metrics
