-- uses: account_entries
asked AS (SELECT DISTINCT miner AS addr, time FROM block_rewards_rows),
SELECT a.addr, a.time, CAST(coalesce(sum(r.amount), 0) AS DECIMAL(28, 8)) AS balance, max(r.time) AS last_change
FROM asked a LEFT JOIN account_rows r ON r.addr = a.addr AND r.time <= a.time GROUP BY a.addr, a.time
