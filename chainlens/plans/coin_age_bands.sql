-- uses: first_spends
ends AS (
    SELECT unnest(generate_series((SELECT min(time) // 86400 FROM txs), (SELECT max(time) // 86400 FROM tx_meta_rows))) AS d
),
held AS (
    SELECT d, value, (d + 1) * 86400 - time AS age FROM ends JOIN spendable_rows ON time < (d + 1) * 86400 AND coalesce(spent, 1e18) >= (d + 1) * 86400
),
banded AS (
    SELECT d, CASE WHEN age < 86400 THEN 0 WHEN age < 7 * 86400 THEN 1 WHEN age < 28 * 86400 THEN 7 ELSE 28 END AS from_days, value FROM held
),
summed AS (SELECT d, from_days, count(*) AS outputs, sum(value) AS value FROM banded GROUP BY ALL),
SELECT DATE '1970-01-01' + CAST(d AS INTEGER) AS day, from_days, outputs, CAST(value AS DECIMAL(28, 8)) AS value,
    CAST(value AS DOUBLE) / CAST(sum(value) OVER (PARTITION BY d) AS DOUBLE) AS share
FROM summed
