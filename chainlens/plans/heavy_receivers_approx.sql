SELECT addr, count(*) AS outputs FROM tx_outputs_rows GROUP BY addr
HAVING count(*) > 0.01 * (SELECT count(*) FROM tx_outputs_rows)
