-- uses: facts
SELECT accession_number, rptownercik, issuercik, nonderiv_trans_sk, person_name, owner_type, company_name, ticker,
       role_score, trans_code, transaction_type, transaction_value,
       if(trans_code IN ('P', 'S'), transaction_value, 0) AS open_market_value,
       if(trans_code = 'A', transaction_value, 0) AS grant_award_value,
       if(trans_code = 'M', transaction_value, 0) AS option_exercise_value,
       if(trans_code = 'G', transaction_value, 0) AS gift_value
FROM facts
