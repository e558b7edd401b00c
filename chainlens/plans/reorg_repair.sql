fetched AS (SELECT hash, min(fetched_at) AS fetched_at FROM block_docs GROUP BY hash),
judged AS (
    SELECT b.hash, b.height, b.time, f.fetched_at,
        (SELECT count(*) FROM tx_meta_rows m WHERE m.blockhash = b.hash AND list_contains(b.tx, m.txid)) AS backed
    FROM blocks b JOIN fetched f ON f.hash = b.hash
    WHERE b.height IN (SELECT height FROM blocks GROUP BY height HAVING count(*) > 1)
),
standing AS (
    SELECT height, hash AS stands FROM judged
    QUALIFY row_number() OVER (PARTITION BY height ORDER BY backed DESC, fetched_at, hash) = 1
),
SELECT j.hash, j.height, j.time, s.stands, r.miner, r.rewards
FROM judged j JOIN standing s ON s.height = j.height AND s.stands <> j.hash
LEFT JOIN block_rewards_rows r ON r.hash = j.hash
