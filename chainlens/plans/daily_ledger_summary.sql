day_b AS (
    SELECT DATE '1970-01-01' + CAST(floor(time / 86400.0) AS INTEGER) AS day, count(*) AS blocks,
        count(DISTINCT miner) AS miners, CAST(sum(rewards) AS DECIMAL(28, 8)) AS rewards
    FROM block_rewards_rows GROUP BY 1
),
day_t AS (
    SELECT DATE '1970-01-01' + CAST(floor(time / 86400.0) AS INTEGER) AS day, count(*) AS txs FROM tx_meta_rows GROUP BY 1
),
day_o AS (
    SELECT DATE '1970-01-01' + CAST(floor(time / 86400.0) AS INTEGER) AS day, count(*) AS outputs,
        CAST(sum(val) AS DECIMAL(28, 8)) AS value
    FROM tx_outputs_rows GROUP BY 1
),
SELECT coalesce(b.day, t.day) AS day, coalesce(b.blocks, 0) AS blocks, coalesce(b.miners, 0) AS miners,
    coalesce(b.rewards, 0)::DECIMAL(28, 8) AS rewards, coalesce(t.txs, 0) AS txs,
    coalesce(o.outputs, 0) AS outputs, coalesce(o.value, 0)::DECIMAL(28, 8) AS value
FROM day_b b FULL JOIN day_t t ON b.day = t.day LEFT JOIN day_o o ON o.day = coalesce(b.day, t.day)
