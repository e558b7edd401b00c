-- uses: hourly_totals, window_metrics
SELECT window_start, time FROM metrics
