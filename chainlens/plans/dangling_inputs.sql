SELECT vin_txid, txid, vin_n,
    CASE WHEN vin_txid NOT IN (SELECT txid FROM txs) THEN 'unknown_tx' ELSE 'no_such_output' END AS reason
FROM tx_inputs_rows i
WHERE vin_txid NOT IN (SELECT txid FROM txs)
   OR NOT EXISTS (SELECT 1 FROM all_outputs_rows o WHERE o.txid = i.vin_txid AND o.n = i.vin_n)
