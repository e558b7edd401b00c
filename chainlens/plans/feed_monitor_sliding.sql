-- then: feed_late_rule, window_metrics
late_params AS (SELECT 3600 AS size_s, 1200 AS slide_s),
SELECT window_start, window_end, time, gini_index, max_hash_rate, miners, blocks FROM metrics
