edges AS (
    SELECT DISTINCT i.vin_txid AS parent, i.txid AS child
    FROM tx_inputs_rows i WHERE i.vin_txid IN (SELECT txid FROM txs)
),
n_par AS (SELECT child AS txid, count(*) AS n FROM edges GROUP BY child),
paths AS (
    WITH RECURSIVE r(txid, d) AS (
        SELECT txid, 0 FROM txs WHERE txid NOT IN (SELECT txid FROM n_par)
        UNION
        SELECT e.child, r.d + 1 FROM r JOIN edges e ON e.parent = r.txid
    )
    SELECT txid, max(d) AS depth FROM r GROUP BY txid
),
SELECT t.txid, CAST(p.depth AS INTEGER) AS depth, CAST(coalesce(n.n, 0) AS INTEGER) AS parents
FROM txs t LEFT JOIN paths p USING (txid) LEFT JOIN n_par n USING (txid)
