payout_first AS (
    SELECT blockhash AS hash,
        list_sort(list_filter(vout, lambda o: len(o.scriptPubKey.addresses) > 0))[1] AS p
    FROM txs WHERE is_cb
),
SELECT b.hash, b.height, b.time, b.nTx, p.p.scriptPubKey.addresses[1] AS miner, p.p.value AS rewards
FROM blocks b JOIN payout_first p ON p.hash = b.hash
WHERE p.p IS NOT NULL
