-- uses: address_owners
owner AS (SELECT addr, min(label) AS owner FROM reach_rows GROUP BY addr),
payer AS (SELECT i.txid, min(o.owner) AS payer FROM in_addr i JOIN owner o USING (addr) GROUP BY i.txid),
paid AS (
    SELECT p.payer, coalesce(o.owner, t.addr) AS payee, t.txid, t.val
    FROM tx_outputs_rows t JOIN payer p USING (txid) LEFT JOIN owner o ON o.addr = t.addr WHERE t.addr <> 'nonstandard'
),
SELECT payer, payee, count(DISTINCT txid) AS txs, count(*) AS outputs, CAST(sum(val) AS DECIMAL(28, 8)) AS value
FROM paid WHERE payer <> payee GROUP BY payer, payee
