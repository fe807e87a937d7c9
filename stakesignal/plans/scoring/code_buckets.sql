-- uses: line_rows
SELECT trans_code,
       if(trans_code IN ('P', 'S'), total, 0) AS open_market_value, if(trans_code = 'A', total, 0) AS grant_award_value,
       if(trans_code = 'M', total, 0) AS option_exercise_value, if(trans_code = 'G', total, 0) AS gift_value
FROM (SELECT trans_code, sum(amount)::VARCHAR::DOUBLE AS total FROM line_rows GROUP BY ALL)
