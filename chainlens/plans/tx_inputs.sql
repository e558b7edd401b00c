SELECT vin_txid, txid, vin_n FROM tx_inputs_rows
