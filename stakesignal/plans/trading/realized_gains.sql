-- A position's acquired shares lie end to end, and those up to "used" have been disposed of.
-- uses: position_trades
WITH summed AS (
    SELECT *, sum(greatest(change, 0)) OVER so_far AS acquired, sum(greatest(-change, 0)) OVER so_far AS disposed
    FROM (
        SELECT *, if(shares < 1e-7, 0, share_change)::VARCHAR::DECIMAL(38, 6) AS change FROM position_trades
        WHERE shares > 0 AND share_change IS NOT NULL AND greatest(shares, price) < 1e12
    )
    WINDOW so_far AS (PARTITION BY holding ORDER BY turn)
), moves AS (
    SELECT *, lag(used, 1, 0) OVER (PARTITION BY holding ORDER BY turn) AS used_before
    FROM (SELECT *, disposed + least(0, min(acquired - disposed) OVER (PARTITION BY holding ORDER BY turn)) AS used FROM summed)
), draws AS (
    SELECT sale.*, greatest(lot.price, 0) AS lot_price, lot.turn AS lot_turn,
           if(lot.turn IS NULL, 0, least(lot.acquired, sale.used) - greatest(lot.acquired - lot.change, sale.used_before)) AS drawn
    FROM moves sale
    LEFT JOIN (FROM moves WHERE change > 0) lot
        ON lot.holding = sale.holding AND least(lot.acquired, sale.used) > greatest(lot.acquired - lot.change, sale.used_before)
    WHERE sale.transaction_type = 'Open Market Sale' AND sale.share_change < 0 AND sale.price > 0
)
SELECT rptownercik, nonderiv_trans_sk, issuercik, trade_date, shares, price,
       sum(drawn)::VARCHAR::DOUBLE AS matched_shares, count(lot_turn) AS lot_count,
       sum((drawn::VARCHAR::DOUBLE * lot_price)::VARCHAR::DECIMAL(38, 6))::VARCHAR::DOUBLE AS cost_basis,
       sum((drawn::VARCHAR::DOUBLE * (price - lot_price))::VARCHAR::DECIMAL(38, 6))::VARCHAR::DOUBLE AS realized_gain
FROM draws GROUP BY ALL
