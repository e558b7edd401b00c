SELECT slot, msg_offset,
    from_json(CASE WHEN parsed THEN value ELSE '{}' END, '{"txid":"VARCHAR","blockhash":"VARCHAR","time":"BIGINT"}').txid AS txid,
    from_json(CASE WHEN parsed THEN value ELSE '{}' END, '{"txid":"VARCHAR","blockhash":"VARCHAR","time":"BIGINT"}').blockhash AS blockhash,
    from_json(CASE WHEN parsed THEN value ELSE '{}' END, '{"txid":"VARCHAR","blockhash":"VARCHAR","time":"BIGINT"}').time AS time
FROM feed_decoded WHERE topic = 'btc_tx_meta' AND parsed
