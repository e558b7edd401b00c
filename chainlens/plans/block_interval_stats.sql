per AS (SELECT height, arg_min(time, hash) AS time FROM blocks GROUP BY height),
iv AS (SELECT height, time, time - lag(time) OVER (ORDER BY height) AS interval FROM per),
SELECT DATE '1970-01-01' + CAST(floor(time / 86400.0) AS INTEGER) AS day, count(*) AS blocks,
    avg(interval) AS mean_interval, min(interval) AS min_interval, max(interval) AS max_interval,
    count(*) FILTER (WHERE interval < 0) AS negative
FROM iv GROUP BY 1
