SELECT txid, (len(vin) = 1 AND vin[1].coinbase IS NOT NULL) AS is_coinbase, CAST(len(vin) AS INTEGER) AS n_in
FROM tx_docs
QUALIFY row_number() OVER (PARTITION BY txid ORDER BY fetched_at) = 1
