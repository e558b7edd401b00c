SELECT txid, blockhash, time FROM tx_meta_rows
