SELECT c.file, c.line_no, c.reason IS NULL AS valid,
    b.j.txid AS txid, b.j.blockhash AS blockhash, b.j.time AS time,
    CAST(len(b.j.vin) AS INTEGER) AS n_in, CAST(len(b.j.vout) AS INTEGER) AS n_out,
    CAST(CASE WHEN c.reason IS NULL THEN coalesce(list_sum(list_transform(b.j.vout, lambda o: o.value)), 0) END AS DECIMAL(28, 8)) AS total_out
FROM tx_json_checked c LEFT JOIN tx_json_body b USING (file, line_no)
