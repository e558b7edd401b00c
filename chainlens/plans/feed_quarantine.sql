SELECT slot, msg_offset, CASE WHEN value IS NULL THEN 'null_value' WHEN NOT parsed THEN 'not_json' ELSE 'missing_field' END AS reason, value
FROM feed_msgs WHERE topic = 'btc_block' AND NOT valid
