per AS (SELECT height, arg_min(miner, hash) AS miner FROM monitor_blocks GROUP BY height),
flagged AS (
    SELECT height, miner,
        CASE WHEN lag(height) OVER w = height - 1 AND lag(miner) OVER w = miner THEN 0 ELSE 1 END AS s
    FROM per WINDOW w AS (ORDER BY height)
),
grouped AS (SELECT *, sum(s) OVER (ORDER BY height) AS g FROM flagged),
SELECT any_value(miner) AS miner, min(height) AS start_height, max(height) AS end_height, CAST(count(*) AS INTEGER) AS length
FROM grouped GROUP BY g HAVING count(*) >= 3
