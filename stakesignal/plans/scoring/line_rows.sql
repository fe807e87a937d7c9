-- Every nonderiv_trans row as delivered (raw), and what is read from it. amount is the value to six decimals.
-- uses: missing_tokens, parsed_numbers
SELECT t AS raw, nonderiv_trans_sk, archive_quarter, received_at,
       CASE WHEN t.accession_number NOT IN (FROM missing_tokens) THEN t.accession_number END AS accession_number,
       CASE WHEN t.trans_code NOT IN (FROM missing_tokens) THEN t.trans_code END AS trans_code,
       upper(regexp_replace(t.trans_code, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS clean_code,
       s.number AS shares,
       p.number AS price,
       CASE WHEN isfinite(shares * price) AND shares * price <> 0 THEN shares * price ELSE 0 END AS transaction_value,
       CASE WHEN abs(transaction_value) < 1e-7 THEN 0 ELSE transaction_value::VARCHAR::DECIMAL(38, 6) END AS amount,
       CASE clean_code
           WHEN 'P' THEN 'Open Market Purchase' WHEN 'S' THEN 'Open Market Sale' WHEN 'A' THEN 'Grant/Award'
           WHEN 'M' THEN 'Option Exercise' WHEN 'G' THEN 'Gift' WHEN 'F' THEN 'Tax/Withholding'
           WHEN 'D' THEN 'Disposition to Issuer' ELSE 'Other'
       END AS transaction_type
FROM nonderiv_trans t
LEFT JOIN parsed_numbers s ON s.spelling = trans_shares
LEFT JOIN parsed_numbers p ON p.spelling = trans_pricepershare
