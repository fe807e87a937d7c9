-- uses: position_trades
SELECT t.rptownercik, t.nonderiv_trans_sk, t.issuercik, t.accession_number, t.trade_date,
       previous.nonderiv_trans_sk AS previous_trans_sk, previous.shares_after AS previous_balance, t.share_change,
       t.shares_after, t.shares_after - (previous_balance + t.share_change) AS unexplained_shares
FROM position_trades t JOIN position_trades previous ON previous.holding = t.holding AND previous.turn = t.turn - 1
WHERE abs(unexplained_shares) >= 1
