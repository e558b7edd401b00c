-- uses: miner_day
SELECT day, count(*) AS miners, CAST(sum(x * x) AS DOUBLE) / nullif(CAST(sum(x) AS DOUBLE) * CAST(sum(x) AS DOUBLE), 0) AS hhi
FROM miner_day GROUP BY day
