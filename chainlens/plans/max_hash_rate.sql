-- uses: hourly_totals, window_metrics
SELECT window_start, max_hash_rate, share_exact FROM metrics
