-- Per-message watermark and late flag over the valid btc_block messages;
-- expects CTE parameters `size_s`, `slide_s` in a CTE named `late_params`.
feed_marked AS (
    SELECT *, max(time) OVER (ORDER BY arrived, slot, msg_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 7200 AS watermark
    FROM feed_valid
),
feed_firsts AS (
    SELECT m.*, p.size_s, p.slide_s,
        time - ((time % p.slide_s) + p.slide_s) % p.slide_s + p.size_s AS last_end
    FROM feed_marked m, late_params p
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY arrived, slot, msg_offset) = 1
),
feed_classified AS (
    SELECT *, coalesce(last_end <= watermark, false) AS late FROM feed_firsts
),
feed_pairs AS (
    SELECT c.*, last_end - size_s - slide_s * k AS window_start, last_end - slide_s * k AS window_end
    FROM feed_classified c, range(0, 3) AS r(k)
    WHERE NOT late AND k < size_s // slide_s
),
feed_kept AS (
    SELECT * FROM feed_pairs WHERE watermark IS NULL OR window_end > watermark
),
wt AS (
    SELECT window_start, window_end, miner, CAST(sum(rewards) AS DECIMAL(28, 8)) AS reward_sum,
        sum(time) AS time_sum, count(*) AS blocks
    FROM feed_kept
    WHERE window_end <= (SELECT max(time) - 7200 FROM feed_valid)
    GROUP BY ALL
),
