SELECT hash, height, time, nTx, miner, rewards FROM block_rewards_rows
WHERE hash NOT IN (SELECT hash FROM stored_blocks)
