-- uses: hourly_totals, window_metrics
SELECT window_start, gini_index, gini_exact FROM metrics
