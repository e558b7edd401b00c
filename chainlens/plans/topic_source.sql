SELECT slot, msg_offset, arrived, value FROM block_feed WHERE topic = 'btc_block'
