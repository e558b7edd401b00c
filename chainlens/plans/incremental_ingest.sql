latest AS (SELECT max(height) AS h FROM stored_blocks),
tx_heights AS (
    SELECT t.txid, b.height FROM txs t JOIN blocks b ON b.hash = t.blockhash
),
in_range AS (
    SELECT txid FROM tx_heights, latest WHERE height > latest.h AND height <= 1000000000
),
SELECT 'btc_block' AS dataset, count(*) AS rows FROM block_rewards_rows, latest WHERE height > latest.h
UNION ALL SELECT 'btc_tx_meta', count(*) FROM tx_meta_rows WHERE txid IN (SELECT txid FROM in_range)
UNION ALL SELECT 'btc_vin', count(*) FROM tx_inputs_rows WHERE txid IN (SELECT txid FROM in_range)
UNION ALL SELECT 'btc_vout', count(*) FROM tx_outputs_rows WHERE txid IN (SELECT txid FROM in_range)
