-- Every date text of the filings that is a real day.
SELECT spelling, try_strptime(spelling, '%d-%b-%Y')::DATE AS day
FROM (SELECT unnest([filing_date, date_of_orig_sub]) AS spelling FROM submissions UNION SELECT trans_date FROM nonderiv_trans)
WHERE regexp_full_match(spelling, '\d\d-[A-Za-z]{3}-\d{4}') AND day >= DATE '1900-01-01'
