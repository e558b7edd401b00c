SELECT vin_txid, vin_n, CAST(count(DISTINCT txid) AS INTEGER) AS spenders, min(txid) AS first_spender, max(txid) AS last_spender
FROM tx_inputs_rows GROUP BY vin_txid, vin_n HAVING count(DISTINCT txid) >= 2
