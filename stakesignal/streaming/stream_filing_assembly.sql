-- uses: missing_tokens
SELECT nonderiv_trans_sk, t.accession_number, t.received_at, if(s.received_at IS NULL, 'unmatched', 'matched') AS status,
       s.received_at AS header_received_at, issuercik
FROM nonderiv_trans t
LEFT JOIN submissions s
    ON s.accession_number = t.accession_number AND abs(epoch_us(s.received_at) - epoch_us(t.received_at)) <= 86400000000
WHERE t.accession_number NOT IN (FROM missing_tokens)
QUALIFY row_number() OVER (PARTITION BY nonderiv_trans_sk, t.accession_number, t.received_at ORDER BY s.received_at, issuercik) = 1
