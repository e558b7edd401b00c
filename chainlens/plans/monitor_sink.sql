-- uses: hourly_totals, window_metrics
SELECT window_start, window_end, time, gini_index, max_hash_rate FROM metrics
