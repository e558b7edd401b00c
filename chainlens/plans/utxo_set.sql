-- uses: utxo_rows
SELECT txid, n, addr, value, time FROM utxo_rows
