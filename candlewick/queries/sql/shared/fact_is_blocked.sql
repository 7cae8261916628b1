SELECT EXISTS (
    FROM raw_candles
    WHERE high < greatest(low, open, close) OR low > least(open, close) OR least(open, close) <= 0 OR volume < 0 OR trades < 0
) OR EXISTS (FROM {{check_symbol_dimension}} WHERE NOT passes)
