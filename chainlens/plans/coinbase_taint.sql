top_miner AS (
    SELECT miner FROM block_rewards_rows GROUP BY miner ORDER BY count(*) DESC, miner LIMIT 1
),
sources AS (
    SELECT DISTINCT t.txid FROM txs t
    WHERE t.is_cb AND t.blockhash IN (SELECT hash FROM block_rewards_rows WHERE miner = (SELECT miner FROM top_miner))
),
edges AS (
    SELECT DISTINCT i.vin_txid AS parent, i.txid AS child FROM tx_inputs_rows i
    WHERE EXISTS (SELECT 1 FROM all_outputs_rows o WHERE o.txid = i.vin_txid AND o.n = i.vin_n)
),
reach AS (
    WITH RECURSIVE r(txid, h) AS (
        SELECT txid, 0 FROM sources
        UNION
        SELECT e.child, r.h + 1 FROM r JOIN edges e ON e.parent = r.txid
    )
    SELECT txid, min(h) AS hops FROM r GROUP BY txid
),
SELECT txid, CAST(hops AS INTEGER) AS hops FROM reach WHERE txid NOT IN (SELECT txid FROM sources)
