feed_reasons AS (
    SELECT CASE WHEN value IS NULL THEN 'null_value' WHEN NOT parsed THEN 'not_json'
                WHEN NOT valid THEN 'missing_field' END AS reason
    FROM feed_msgs WHERE topic = 'btc_block'
),
SELECT 'tx_json' AS source, reason, count(*) AS n FROM tx_json_checked WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'block_feed' AS source, reason, count(*) AS n FROM feed_reasons WHERE reason IS NOT NULL GROUP BY reason
