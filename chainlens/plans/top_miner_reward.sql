-- uses: hourly_totals, window_metrics
SELECT window_start, top_miner, top_reward FROM metrics
