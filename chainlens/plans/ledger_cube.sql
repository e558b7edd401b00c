moved AS (
    SELECT o.txid, o.value, o.type, DATE '1970-01-01' + CAST(floor(o.time / 86400) AS INTEGER) AS day, b.miner
    FROM all_outputs_rows o JOIN tx_meta_rows m USING (txid) LEFT JOIN block_rewards_rows b ON b.hash = m.blockhash
    WHERE NOT o.is_cb
),
SELECT day, type, miner, grouping(day) = 1 AS all_days, grouping(type) = 1 AS all_types, grouping(miner) = 1 AS all_miners,
    count(DISTINCT txid) AS txs, count(*) AS outputs, CAST(sum(value) AS DECIMAL(28, 8)) AS value
FROM moved GROUP BY CUBE (day, type, miner)
