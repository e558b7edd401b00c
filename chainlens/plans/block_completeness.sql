refs AS (SELECT DISTINCT hash AS blockhash, t.tx_id AS txid FROM blocks, unnest(tx) AS t(tx_id)),
delivered AS (
    SELECT r.blockhash, count(*) AS delivered FROM refs r
    WHERE EXISTS (SELECT 1 FROM all_txs a WHERE a.txid = r.txid AND a.blockhash = r.blockhash)
    GROUP BY r.blockhash
),
SELECT b.hash, b.height, b.nTx, CAST(coalesce(d.delivered, 0) AS INTEGER) AS delivered,
    CAST(b.nTx - coalesce(d.delivered, 0) AS INTEGER) AS missing
FROM blocks b LEFT JOIN delivered d ON d.blockhash = b.hash
WHERE coalesce(d.delivered, 0) < b.nTx
