SELECT height, hash, time FROM blocks WHERE height = (SELECT max(height) FROM block_docs)
