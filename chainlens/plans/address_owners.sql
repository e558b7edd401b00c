-- Addresses spent together, and every label that one can reach.
in_addr AS (
    SELECT DISTINCT i.txid, o.addresses[1] AS addr
    FROM tx_inputs_rows i JOIN all_outputs_rows o ON o.txid = i.vin_txid AND o.n = i.vin_n
    WHERE len(o.addresses) > 0
),
hub AS (SELECT txid, min(addr) AS h FROM in_addr GROUP BY txid),
links AS (
    SELECT a.addr AS a, h.h AS b FROM in_addr a JOIN hub h USING (txid)
    UNION SELECT h.h, a.addr FROM in_addr a JOIN hub h USING (txid)
),
reach_rows AS (
    WITH RECURSIVE r(addr, label) AS (
        SELECT DISTINCT addr, addr FROM in_addr
        UNION
        SELECT r.addr, l.b FROM r JOIN links l ON l.a = r.label
    )
    SELECT addr, label FROM r
),
