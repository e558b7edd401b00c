-- uses: account_entries
SELECT addr, row_number() OVER w AS entry, time, txid, out_txid, out_n, amount, CAST(sum(amount) OVER w AS DECIMAL(28, 8)) AS balance
FROM account_rows WINDOW w AS (PARTITION BY addr ORDER BY time, debit, out_txid, out_n ROWS UNBOUNDED PRECEDING)
