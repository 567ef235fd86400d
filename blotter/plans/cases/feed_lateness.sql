WITH once AS (SELECT DISTINCT update_id, changed_at, received_at FROM status_updates),
timed AS (
    SELECT date_trunc('month', received_at)::DATE AS month_start,
        floor((epoch_us(received_at) - epoch_us(changed_at)) / 1e6)::BIGINT AS delay,
        greatest(0, (max(epoch_us(changed_at)) OVER earlier - epoch_us(changed_at)) // 1000000) AS behind
    FROM once WINDOW earlier AS (ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT month_start, count(*) AS updates, list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_s,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_s, max(delay) AS max_delay_s,
    max(behind) AS safe_watermark_s, count(*) FILTER (behind > 86400) AS lost_at_1_day,
    count(*) FILTER (behind > 7 * 86400) AS lost_at_7_days, count(*) FILTER (behind > 30 * 86400) AS lost_at_30_days
FROM timed GROUP BY month_start
