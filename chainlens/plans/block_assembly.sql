first_block AS (SELECT hash, min(fetched_at) AS first_fetched FROM block_docs GROUP BY hash),
first_doc AS (SELECT txid, blockhash AS hash, min(fetched_at) AS fetched FROM tx_docs GROUP BY ALL),
listed AS (SELECT DISTINCT hash, unnest(tx) AS txid FROM blocks),
arrived AS (
    SELECT l.hash, max(d.fetched) AS last_doc FROM listed l LEFT JOIN first_doc d USING (hash, txid)
    GROUP BY l.hash HAVING count(*) = count(d.fetched)
),
SELECT b.hash, b.height, b.time, b.nTx, f.first_fetched, greatest(f.first_fetched, a.last_doc) AS complete_at
FROM blocks b JOIN first_block f USING (hash) JOIN arrived a USING (hash)
