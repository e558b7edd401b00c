-- uses: miner_day
shares AS (
    SELECT miner, day, CAST(x AS DOUBLE) / nullif(CAST(sum(x) OVER (PARTITION BY day) AS DOUBLE), 0) AS share
    FROM miner_day
),
SELECT miner, day, share, lag(day) OVER w AS prev_day, lag(share) OVER w AS prev_share,
    share - lag(share) OVER w AS change
FROM shares WINDOW w AS (PARTITION BY miner ORDER BY day)
