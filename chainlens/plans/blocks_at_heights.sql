SELECT hash, height, time, nTx FROM blocks
WHERE height BETWEEN (SELECT min(height) FROM block_docs) AND (SELECT max(height) FROM block_docs)
