SELECT hash, height, time, nTx, tx, fetched_at FROM block_docs
QUALIFY row_number() OVER (PARTITION BY hash ORDER BY fetched_at) = 1
