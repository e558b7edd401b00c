-- uses: utxo_rows
first_spend AS (
    SELECT i.vin_txid, i.vin_n, min(t.time) AS spent_at
    FROM tx_inputs_rows i JOIN txs t ON t.txid = i.txid GROUP BY 1, 2
),
spent AS (
    SELECT DATE '1970-01-01' + CAST(floor(o.time / 86400.0) AS INTEGER) AS day, count(*) AS spent,
        avg(f.spent_at - o.time) AS mean_life, max(f.spent_at - o.time) AS max_life
    FROM all_outputs_rows o JOIN first_spend f ON f.vin_txid = o.txid AND f.vin_n = o.n GROUP BY 1
),
unspent AS (
    SELECT DATE '1970-01-01' + CAST(floor(time / 86400.0) AS INTEGER) AS day, count(*) AS unspent FROM utxo_rows GROUP BY 1
),
SELECT coalesce(s.day, u.day) AS day, coalesce(s.spent, 0) AS spent, s.mean_life, s.max_life, coalesce(u.unspent, 0) AS unspent
FROM spent s FULL JOIN unspent u ON s.day = u.day
