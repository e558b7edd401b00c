SELECT CAST(row_number() OVER (ORDER BY height DESC, time DESC, hash DESC) AS INTEGER) AS rank,
    hash, height, time, nTx, miner, rewards
FROM feed_first
QUALIFY rank <= 20
