ar AS (
    SELECT addr, count(*) AS outputs, CAST(sum(val) AS DECIMAL(28, 8)) AS received
    FROM tx_outputs_rows WHERE addr <> 'nonstandard' GROUP BY addr
),
SELECT CAST(row_number() OVER (ORDER BY received DESC, addr) AS INTEGER) AS rank, addr, received, outputs
FROM ar QUALIFY rank <= 100
