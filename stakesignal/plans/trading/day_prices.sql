-- uses: market_trades
SELECT issuercik, trade_date AS price_date, median(price) AS market_price FROM market_trades GROUP BY ALL
