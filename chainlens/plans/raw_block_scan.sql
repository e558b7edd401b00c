SELECT hash, any_value(height) AS height, any_value(time) AS time, any_value(nTx) AS nTx,
    CAST(any_value(len(tx)) AS INTEGER) AS n_listed, min(fetched_at) AS first_fetched, count(*) AS copies
FROM block_docs GROUP BY hash
