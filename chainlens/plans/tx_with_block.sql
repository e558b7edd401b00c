refs AS (
    SELECT DISTINCT hash AS blockhash, t.tx_id, height, time, nTx
    FROM blocks, unnest(tx) AS t(tx_id)
),
docs AS (
    SELECT txid, blockhash, CAST(len(vin) AS INTEGER) AS n_in, CAST(len(vout) AS INTEGER) AS n_out,
        (len(vin) = 1 AND vin[1].coinbase IS NOT NULL) AS is_coinbase
    FROM tx_docs
    QUALIFY row_number() OVER (PARTITION BY txid ORDER BY fetched_at) = 1
),
SELECT d.txid, d.blockhash, r.height, r.time, r.nTx, d.n_in, d.n_out, d.is_coinbase
FROM refs r JOIN docs d ON d.txid = r.tx_id AND d.blockhash = r.blockhash
