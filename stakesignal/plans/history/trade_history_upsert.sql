-- uses: current_lines
SELECT nonderiv_trans_sk, accession_number, issuercik, trade_date,
       CASE WHEN raw.security_title NOT IN (FROM missing_tokens) THEN upper(raw.security_title) END AS security_title,
       CASE WHEN raw.direct_indirect_ownership NOT IN (FROM missing_tokens) THEN upper(raw.direct_indirect_ownership) END
           AS ownership_form,
       transaction_type, shares, price, transaction_value, number AS shares_after, first_received_at
FROM current_lines LEFT JOIN parsed_numbers ON spelling = raw.shrs_ownd_folwng_trans
