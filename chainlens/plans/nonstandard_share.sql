SELECT DATE '1970-01-01' + CAST(floor(time / 86400.0) AS INTEGER) AS day, count(*) AS outputs,
    count(*) FILTER (WHERE addr = 'nonstandard') AS nonstandard,
    CAST(count(*) FILTER (WHERE addr = 'nonstandard') AS DOUBLE) / count(*) AS share
FROM tx_outputs_rows GROUP BY 1
