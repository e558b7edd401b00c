heights AS (SELECT t.txid, b.height FROM txs t JOIN blocks b ON b.hash = t.blockhash),
SELECT i.txid, i.vin_txid, i.vin_n, c.height AS coinbase_height, s.height AS spend_height, s.height - c.height AS depth
FROM tx_inputs_rows i
JOIN txs cb ON cb.txid = i.vin_txid AND cb.is_cb
JOIN heights c ON c.txid = i.vin_txid
JOIN heights s ON s.txid = i.txid
WHERE s.height - c.height < 100
