-- uses: market_trades
SELECT nonderiv_trans_sk, issuercik, trade_date, price, transaction_value, median(price) OVER peers AS median_price,
       price / median_price AS price_ratio, count(*) OVER peers AS peer_count
FROM market_trades
WINDOW peers AS (PARTITION BY issuercik, date_trunc('month', trade_date))
QUALIFY peer_count >= 5 AND (price_ratio > 10 OR price_ratio < 0.1e0)
