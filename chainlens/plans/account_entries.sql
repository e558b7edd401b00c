-- Credits and debits of every address.
first_spender AS (
    SELECT i.vin_txid AS txid, i.vin_n AS n, min(struct_pack(t := s.time, id := i.txid)) AS s
    FROM tx_inputs_rows i JOIN tx_meta_rows s ON s.txid = i.txid GROUP BY ALL
),
credits AS (
    SELECT o.addresses[1] AS addr, o.txid, o.n, o.value, o.time FROM all_outputs_rows o SEMI JOIN tx_meta_rows USING (txid)
    WHERE o.value > 0 AND len(o.addresses) > 0
),
account_rows AS (
    SELECT addr, time, 0 AS debit, txid, txid AS out_txid, n AS out_n, CAST(value AS DECIMAL(28, 8)) AS amount FROM credits
    UNION ALL
    SELECT c.addr, f.s.t, 1, f.s.id, c.txid, c.n, -c.value FROM credits c JOIN first_spender f USING (txid, n)
),
