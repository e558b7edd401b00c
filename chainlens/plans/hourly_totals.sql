-- Per (hour, miner) totals of the monitor blocks.
wt AS (
    SELECT time - ((time % 3600) + 3600) % 3600 AS window_start,
        time - ((time % 3600) + 3600) % 3600 + 3600 AS window_end,
        miner, CAST(sum(rewards) AS DECIMAL(28, 8)) AS reward_sum, sum(time) AS time_sum, count(*) AS blocks
    FROM monitor_blocks GROUP BY ALL
),
