-- then: window_metrics
first_fetch AS (
    SELECT hash, CAST(floor(epoch_us(min(fetched_at)) / 1000000) AS BIGINT) AS fetched FROM block_docs GROUP BY hash
),
placed AS (
    SELECT b.*, f.fetched FROM block_rewards_rows b JOIN first_fetch f USING (hash)
),
wt AS (
    SELECT fetched - ((fetched % 3600) + 3600) % 3600 AS window_start,
        fetched - ((fetched % 3600) + 3600) % 3600 + 3600 AS window_end,
        miner, CAST(sum(rewards) AS DECIMAL(28, 8)) AS reward_sum, sum(time) AS time_sum, count(*) AS blocks
    FROM placed GROUP BY ALL
),
SELECT window_start, window_end, time, gini_index, max_hash_rate, miners, blocks FROM metrics
