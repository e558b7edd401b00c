-- uses: hourly_totals, window_metrics
all_blocks AS (
    SELECT hash, height, time FROM blocks
    UNION ALL
    SELECT hash, height, time FROM stored_blocks WHERE hash NOT IN (SELECT hash FROM blocks)
),
rivals AS (
    SELECT time // 3600 * 3600 AS window_start, count(*) AS rival_blocks FROM all_blocks
    WHERE height IN (SELECT height FROM all_blocks GROUP BY height HAVING count(*) >= 2) GROUP BY ALL
),
twice AS (
    SELECT m.time // 3600 * 3600 AS window_start, count(DISTINCT (i.vin_txid, i.vin_n)) AS double_spends
    FROM tx_inputs_rows i JOIN tx_meta_rows m ON m.txid = i.txid
    WHERE (SELECT count(DISTINCT j.txid) FROM tx_inputs_rows j WHERE j.vin_txid = i.vin_txid AND j.vin_n = i.vin_n) >= 2
    GROUP BY ALL
),
hours AS (SELECT window_start FROM metrics UNION SELECT window_start FROM rivals UNION SELECT window_start FROM twice),
watched AS (
    SELECT window_start, coalesce(s > 0 AND xmax * 100 > s * 51, false) AS majority, CASE WHEN s > 0 THEN top_miner END AS top_miner,
        share_exact AS top_share, coalesce(rival_blocks, 0) AS rival_blocks, coalesce(double_spends, 0) AS double_spends
    FROM hours LEFT JOIN metrics USING (window_start) LEFT JOIN rivals USING (window_start) LEFT JOIN twice USING (window_start)
),
SELECT * FROM watched WHERE majority OR rival_blocks > 0 OR double_spends > 0
