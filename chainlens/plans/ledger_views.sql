-- Shared views for the expected-result SQL (DuckDB dialect) over the raw tables
-- block_docs, tx_docs, tx_json, block_feed and stored_blocks.
WITH
tx_json_checked AS (
    SELECT file, line_no, doc,
        CASE
            WHEN doc IS NULL OR regexp_matches(doc, '^\s*$') THEN 'blank'
            WHEN json_type(CASE WHEN json_valid(doc) THEN doc ELSE 'null' END) <> 'OBJECT' THEN 'not_json'
            WHEN coalesce(json_type(doc, '$.txid'), '') <> 'VARCHAR'
              OR coalesce(json_type(doc, '$.blockhash'), '') <> 'VARCHAR'
              OR coalesce(json_type(doc, '$.time'), '') NOT IN ('BIGINT', 'UBIGINT')
              OR coalesce(json_type(doc, '$.vin'), '') <> 'ARRAY'
              OR json_array_length(doc, '$.vin') = 0
              OR coalesce(json_type(doc, '$.vout'), '') <> 'ARRAY' THEN 'missing_field'
        END AS reason
    FROM tx_json
),
tx_json_body AS (
    SELECT file, line_no,
        from_json(doc, '{"txid":"VARCHAR","blockhash":"VARCHAR","time":"BIGINT","vin":[{"coinbase":"VARCHAR","txid":"VARCHAR","vout":"INTEGER"}],"vout":[{"n":"INTEGER","value":"DECIMAL(16,8)","scriptPubKey":{"type":"VARCHAR","addresses":["VARCHAR"]}}]}') AS j
    FROM tx_json_checked
    WHERE reason IS NULL
),
all_txs AS (
    SELECT txid, blockhash, time, vin, vout FROM tx_docs
    UNION ALL
    SELECT j.txid, j.blockhash, j.time, j.vin, j.vout FROM tx_json_body
),
txs AS (
    SELECT *, (len(vin) = 1 AND vin[1].coinbase IS NOT NULL) AS is_cb
    FROM all_txs
    QUALIFY row_number() OVER (PARTITION BY txid ORDER BY blockhash) = 1
),
blocks AS (
    SELECT hash, height, time, nTx, tx
    FROM block_docs
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY fetched_at) = 1
),
payout0 AS (
    SELECT blockhash AS hash, list_filter(vout, lambda o: o.n = 0)[1] AS p
    FROM txs WHERE is_cb
),
block_rewards_rows AS (
    SELECT b.hash, b.height, b.time, b.nTx,
        p.p.scriptPubKey.addresses[1] AS miner, p.p.value AS rewards
    FROM blocks b JOIN payout0 p ON p.hash = b.hash
    WHERE len(p.p.scriptPubKey.addresses) > 0
),
monitor_blocks AS (
    SELECT hash, height, time, nTx, miner, rewards FROM stored_blocks
    UNION ALL
    SELECT * FROM block_rewards_rows WHERE hash NOT IN (SELECT hash FROM stored_blocks)
),
ordinary_txs AS (
    SELECT * FROM txs WHERE NOT is_cb
),
tx_meta_rows AS (
    SELECT txid, blockhash, time FROM txs WHERE blockhash IS NOT NULL
),
tx_inputs_rows AS (
    SELECT DISTINCT i.txid AS vin_txid, t.txid, i.vout AS vin_n
    FROM ordinary_txs t, unnest(t.vin) AS u(i)
),
tx_outputs_rows AS (
    SELECT t.txid, o.value AS val,
        CASE WHEN len(o.scriptPubKey.addresses) > 0 THEN o.scriptPubKey.addresses[1] ELSE 'nonstandard' END AS addr,
        o.n AS vout_n, t.time
    FROM ordinary_txs t, unnest(t.vout) AS u(o)
),
feed_decoded AS (
    SELECT topic, slot, msg_offset, arrived, value,
        coalesce(json_type(CASE WHEN json_valid(value) THEN value ELSE 'null' END) = 'OBJECT', false) AS parsed
    FROM block_feed
),
feed_fields AS (
    SELECT topic, slot, msg_offset, arrived, value, parsed,
        from_json(CASE WHEN parsed THEN value ELSE '{}' END, '{"hash":"VARCHAR","height":"BIGINT","time":"BIGINT","nTx":"INTEGER","miner":"VARCHAR","rewards":"DECIMAL(16,8)"}') AS f
    FROM feed_decoded
),
feed_msgs AS (
    SELECT topic, slot, msg_offset, arrived, value, parsed,
        f.hash AS hash, f.height AS height, f.time AS time, f.nTx AS nTx, f.miner AS miner, f.rewards AS rewards,
        parsed AND f.hash IS NOT NULL AND f.height IS NOT NULL AND f.time IS NOT NULL
            AND f.nTx IS NOT NULL AND f.miner IS NOT NULL AND f.rewards IS NOT NULL AS valid
    FROM feed_fields
),
feed_valid AS (
    SELECT * FROM feed_msgs WHERE topic = 'btc_block' AND valid
),
feed_first AS (
    SELECT * FROM feed_valid
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY arrived, slot, msg_offset) = 1
),
all_outputs_rows AS (
    SELECT t.txid, o.n, o.value, o.scriptPubKey.addresses AS addresses, o.scriptPubKey.type AS type, t.time, t.is_cb
    FROM txs t, unnest(t.vout) AS u(o)
),
