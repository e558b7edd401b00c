SELECT hash, height, time, nTx, miner, rewards FROM block_rewards_rows
