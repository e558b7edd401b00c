-- uses: miner_day
ranked AS (
    SELECT day, x, row_number() OVER (PARTITION BY day ORDER BY x DESC, miner) AS k,
        sum(x) OVER (PARTITION BY day ORDER BY x DESC, miner ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
        sum(x) OVER (PARTITION BY day) AS s, max(x) OVER (PARTITION BY day) AS xmax
    FROM miner_day
),
SELECT day, CAST(min(k) AS INTEGER) AS nakamoto, any_value(CAST(xmax AS DOUBLE) / CAST(s AS DOUBLE)) AS top_share
FROM ranked WHERE s > 0 AND running * 2 > s GROUP BY day
