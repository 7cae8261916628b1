WITH records AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, feed.received_at) AS slot_start, symbol, minute, event_time, status
    FROM trade_feed AS feed
    LEFT JOIN {{judged_trades}} AS trades USING (msg_partition, msg_offset)
), slots AS (
    SELECT slot_start,
        (sum(count(*)) OVER so_far)::BIGINT AS received,
        (sum(count(*) FILTER (status <> 'late')) OVER so_far)::BIGINT AS consumed,
        (sum(count(*) FILTER (status = 'late')) OVER so_far)::BIGINT AS late,
        (sum(count(*) FILTER (status IS NULL)) OVER so_far)::BIGINT AS malformed,
        max(max(event_time)) OVER so_far AS newest,
        count(*) / 300 AS rate_per_s
    FROM records
    GROUP BY slot_start
    WINDOW so_far AS (ORDER BY slot_start)
), bars AS (
    SELECT symbol, minute, min(slot_start) AS opened_in FROM records WHERE status <> 'late' GROUP BY ALL
)
SELECT slot_start, received, consumed, late, malformed,
    (SELECT count(*) FROM bars WHERE opened_in <= slot_start AND minute + INTERVAL 65 SECOND <= newest)
        AS windows_written,
    rate_per_s
FROM slots
