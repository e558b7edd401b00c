SELECT (SELECT max(height) FROM block_docs) AS last_height,
    (SELECT count(DISTINCT txid) FROM all_txs) AS num_tx,
    (SELECT count(DISTINCT hash) FROM block_docs) AS num_blocks
