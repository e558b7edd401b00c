SELECT time, txid, vout_n, addr, val FROM tx_outputs_rows
WHERE time >= 1767225600 AND time < 1767225600 + 86400
ORDER BY time, txid, vout_n
LIMIT 1000
