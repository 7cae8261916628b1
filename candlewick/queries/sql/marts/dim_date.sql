SELECT DISTINCT strftime(dt, '%Y%m%d')::BIGINT AS date_key, dt AS date,
    year(dt) AS year, quarter(dt) AS quarter, month(dt) AS month, day(dt) AS day_of_month,
    week(dt) AS iso_week, isodow(dt) AS iso_day_of_week,
    rpad(dayname(dt), 9, ' ') AS day_name, rpad(monthname(dt), 9, ' ') AS month_name,
    isodow(dt) > 5 AS is_weekend, day(dt) = 1 AS is_month_start, day(dt + 1) = 1 AS is_month_end
FROM raw_candles
