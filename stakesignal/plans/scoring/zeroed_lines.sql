-- uses: line_rows
SELECT nonderiv_trans_sk, shares, price, transaction_value FROM line_rows WHERE isfinite(shares * price) IS NOT TRUE
