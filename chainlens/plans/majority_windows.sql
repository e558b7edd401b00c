-- uses: hourly_totals, window_metrics
SELECT window_start, top_miner, share_exact AS share, blocks FROM metrics
WHERE s > 0 AND xmax * 100 > s * 51
