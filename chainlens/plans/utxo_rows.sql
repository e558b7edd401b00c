-- Spendable outputs that no input names.
utxo_rows AS (
    SELECT txid, n, CASE WHEN len(addresses) > 0 THEN addresses[1] ELSE 'nonstandard' END AS addr, value, time
    FROM all_outputs_rows o
    WHERE value > 0 AND (len(addresses) > 0 OR (addresses IS NULL AND type IS DISTINCT FROM 'nulldata'))
      AND NOT EXISTS (SELECT 1 FROM tx_inputs_rows i WHERE i.vin_txid = o.txid AND i.vin_n = o.n)
),
