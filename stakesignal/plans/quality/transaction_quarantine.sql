-- uses: line_rows, parsed_dates
FROM (
    SELECT raw.accession_number, nonderiv_trans_sk, raw.trans_date, raw.trans_code, raw.trans_shares, raw.trans_pricepershare,
           concat_ws(',',
               CASE WHEN t.accession_number IS NULL THEN 'no_accession' END,
               CASE WHEN shares IS NULL THEN 'bad_shares' END,
               CASE WHEN price IS NULL AND raw.trans_pricepershare NOT IN (FROM missing_tokens) THEN 'bad_price' END,
               CASE WHEN shares < 0 OR price < 0 THEN 'negative' END,
               CASE WHEN NOT isfinite(shares * price) THEN 'overflow' END,
               CASE WHEN t.trans_code IS NULL THEN 'no_code' END,
               CASE WHEN t.trans_code <> clean_code THEN 'unclean_code' END,
               CASE WHEN day IS NULL THEN 'bad_date' END) AS faults
    FROM line_rows t LEFT JOIN parsed_dates ON spelling = raw.trans_date
)
WHERE faults <> ''
