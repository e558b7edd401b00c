named AS (
    SELECT addr, DATE '1970-01-01' + CAST(floor(time / 86400.0) AS INTEGER) AS day
    FROM tx_outputs_rows WHERE addr <> 'nonstandard'
),
firsts AS (SELECT addr, min(day) AS day FROM named GROUP BY addr),
SELECT f.day, f.new_addresses, a.active_addresses
FROM (SELECT day, count(*) AS new_addresses FROM firsts GROUP BY day) f
JOIN (SELECT day, count(DISTINCT addr) AS active_addresses FROM named GROUP BY day) a USING (day)
