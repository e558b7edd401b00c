SELECT txid, val, addr, vout_n FROM tx_outputs_rows
