-- then: feed_late_rule
late_params AS (SELECT 3600 AS size_s, 3600 AS slide_s),
SELECT slot, msg_offset, hash, time, arrived, watermark - time AS lateness
FROM feed_classified WHERE late
