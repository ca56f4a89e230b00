SELECT ticker,
    (sum(trade_vol) FILTER (trade_year = 2021))::BIGINT AS vol_2021,
    (sum(trade_vol) FILTER (trade_year = 2022))::BIGINT AS vol_2022,
    (sum(trade_vol) FILTER (trade_year = 2023))::BIGINT AS vol_2023,
    (sum(trade_vol) FILTER (trade_year = 2024))::BIGINT AS vol_2024
FROM prices
GROUP BY ticker
