-- uses: account_entries
moved AS (
    SELECT addr, DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER) AS day, CAST(sum(amount) * 100000000 AS HUGEINT) AS x
    FROM account_rows GROUP BY ALL
),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM moved),
held AS (
    SELECT d.day, m.addr, CAST(sum(m.x) AS HUGEINT) AS x FROM days d JOIN moved m ON m.day <= d.day GROUP BY ALL HAVING sum(m.x) > 0
),
ranked AS (SELECT day, x, row_number() OVER (PARTITION BY day ORDER BY x, addr) AS i FROM held),
sums AS (
    SELECT day, CAST(count(*) AS HUGEINT) AS n, CAST(sum(x) AS HUGEINT) AS s, CAST(sum(i * x) AS HUGEINT) AS a, max(x) AS top FROM ranked GROUP BY day
),
parts AS (
    SELECT day, n, s, 100 * (2 * a - (n + 1) * s) AS gp, n * s AS gq, 100 * top AS sp FROM sums
),
SELECT d.day, CAST(coalesce(n, 0) AS BIGINT) AS holders, CAST(coalesce(s, 0) AS DECIMAL(38, 0)) / 100000000 AS total,
    (gp // gq + CASE WHEN 2 * (gp % gq) > gq OR (2 * (gp % gq) = gq AND (gp // gq) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 AS gini_index,
    (sp // s + CASE WHEN 2 * (sp % s) > s OR (2 * (sp % s) = s AND (sp // s) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 AS top_share
FROM days d LEFT JOIN parts USING (day)
