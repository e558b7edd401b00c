per_height AS (SELECT height, max(time) AS hmax FROM blocks GROUP BY height),
running AS (
    SELECT height, max(hmax) OVER (ORDER BY height ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_time
    FROM per_height
),
chosen AS (SELECT height, arg_min(time, hash) AS time FROM blocks GROUP BY height),
recent AS (
    SELECT height, list_sort(list(time) OVER (ORDER BY height ROWS BETWEEN 11 PRECEDING AND 1 PRECEDING)) AS r FROM chosen
),
medians AS (SELECT height, r[(len(r) - 1) // 2 + 1] AS median FROM recent WHERE len(r) > 0),
SELECT b.hash, 'backwards' AS kind, b.height, b.time, r.prev_time AS reference
FROM blocks b JOIN running r USING (height) WHERE b.time < r.prev_time
UNION ALL
SELECT b.hash, 'ahead' AS kind, b.height, b.time, m.median AS reference
FROM blocks b JOIN medians m USING (height) WHERE b.time > m.median + 7200
