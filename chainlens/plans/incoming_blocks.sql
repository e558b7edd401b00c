SELECT hash, height, time, nTx, miner, rewards, slot, msg_offset, arrived FROM feed_first
