-- uses: utxo_rows
SELECT addr, CAST(sum(value) AS DECIMAL(28, 8)) AS balance, count(*) AS utxos
FROM utxo_rows WHERE addr <> 'nonstandard' GROUP BY addr
