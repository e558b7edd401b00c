-- Outputs that can be spent, with the time of their first spender.
first_spend AS (
    SELECT i.vin_txid, i.vin_n, min(m.time) AS spent FROM tx_inputs_rows i JOIN tx_meta_rows m ON m.txid = i.txid GROUP BY ALL
),
spendable_rows AS (
    SELECT o.txid, o.n, o.value, o.time, s.spent
    FROM all_outputs_rows o LEFT JOIN first_spend s ON s.vin_txid = o.txid AND s.vin_n = o.n
    WHERE value > 0 AND (len(addresses) > 0 OR (addresses IS NULL AND type IS DISTINCT FROM 'nulldata'))
),
