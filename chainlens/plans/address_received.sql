SELECT addr, count(*) AS outputs, CAST(sum(val) AS DECIMAL(28, 8)) AS received, count(DISTINCT txid) AS txs
FROM tx_outputs_rows GROUP BY addr
