SELECT hash AS blockhash, CAST(p.pos - 1 AS INTEGER) AS pos, tx[p.pos] AS tx_id, height, time, nTx
FROM blocks, unnest(generate_series(1, len(tx))) AS p(pos)
