listed AS (
    SELECT t.txid, u.i.txid AS src_txid, u.i.vout AS src_n
    FROM ordinary_txs t, unnest(t.vin) AS u(i)
),
valued AS (
    SELECT l.txid, o.value FROM listed l
    LEFT JOIN all_outputs_rows o ON o.txid = l.src_txid AND o.n = l.src_n
),
ins AS (
    SELECT txid, count(*) AS n_in, count(value) AS resolved, sum(value) AS in_value FROM valued GROUP BY txid
),
fees AS (
    SELECT i.txid, t.time,
        CAST(i.in_value - coalesce(list_sum(list_transform(t.vout, lambda o: o.value)), 0) AS DECIMAL(28, 8)) AS fee
    FROM ins i JOIN ordinary_txs t USING (txid) WHERE i.resolved = i.n_in
),
SELECT DATE '1970-01-01' + CAST(floor(time / 86400.0) AS INTEGER) AS day, count(*) AS txs,
    CAST(sum(fee) AS DECIMAL(28, 8)) AS total_fee, max(fee) AS max_fee, min(fee) AS min_fee
FROM fees GROUP BY 1
