-- uses: hourly_totals, window_metrics
tx_height AS (SELECT t.txid, t.time, b.height FROM tx_meta_rows t LEFT JOIN blocks b ON b.hash = t.blockhash),
every AS (
    SELECT 'btc_block' AS dataset, * FROM monitor_blocks
    UNION ALL BY NAME SELECT 'btc_tx_meta' AS dataset, m.*, h.height FROM tx_meta_rows m JOIN tx_height h USING (txid)
    UNION ALL BY NAME SELECT 'btc_vin' AS dataset, i.*, h.time, h.height FROM tx_inputs_rows i JOIN tx_height h USING (txid)
    UNION ALL BY NAME SELECT 'btc_vout' AS dataset, o.txid, o.val, o.addr, o.vout_n, h.time, h.height FROM tx_outputs_rows o JOIN tx_height h USING (txid)
    UNION ALL BY NAME SELECT 'monitor_data' AS dataset, window_start, window_end, time, gini_index, max_hash_rate FROM metrics
),
SELECT dataset, time, height, hash, nTx, miner, rewards, txid, blockhash, vin_txid, vin_n, vout_n, val, addr,
    window_start, window_end, gini_index, max_hash_rate
FROM every
