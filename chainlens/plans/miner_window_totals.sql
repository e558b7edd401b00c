-- uses: hourly_totals
SELECT window_start, miner, reward_sum, time_sum, blocks FROM wt
