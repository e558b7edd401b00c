per_tx AS (
    SELECT txid, time, NOT is_cb AS ordinary
    FROM txs WHERE blockhash IS NOT NULL
),
t AS (
    SELECT time - ((time % 3600) + 3600) % 3600 AS window_start, count(*) AS txs,
        count(*) FILTER (WHERE ordinary) AS ordinary
    FROM per_tx GROUP BY 1
),
o AS (
    SELECT time - ((time % 3600) + 3600) % 3600 AS window_start, count(*) AS outputs,
        CAST(sum(val) AS DECIMAL(28, 8)) AS value
    FROM tx_outputs_rows GROUP BY 1
),
SELECT t.window_start, t.txs, t.ordinary, coalesce(o.outputs, 0) AS outputs, coalesce(o.value, 0)::DECIMAL(28, 8) AS value
FROM t LEFT JOIN o USING (window_start)
