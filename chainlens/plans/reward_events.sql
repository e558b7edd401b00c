SELECT hash, miner, rewards, time FROM feed_first
