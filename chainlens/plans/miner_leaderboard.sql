per AS (
    SELECT miner, count(*) AS blocks, CAST(sum(rewards) AS DECIMAL(28, 8)) AS rewards,
        min(time) AS first_time, max(time) AS last_time
    FROM monitor_blocks GROUP BY miner
),
SELECT miner, blocks, rewards, first_time, last_time,
    CAST(row_number() OVER (ORDER BY rewards DESC, miner) AS INTEGER) AS rank
FROM per
