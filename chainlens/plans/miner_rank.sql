-- uses: hourly_totals
SELECT window_start, miner, reward_sum,
    CAST(row_number() OVER (PARTITION BY window_start ORDER BY reward_sum, miner) AS INTEGER) AS rank
FROM wt
