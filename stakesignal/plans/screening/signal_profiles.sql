-- uses: ranked_view, record_labels, formatted_amounts
SELECT record_label, capacity_signal_score, capacity_tier, owner_type, company_name, ticker, role_score, why_surfaced,
       COLUMNS('_text$'), filing_count
FROM ranked_view NATURAL JOIN record_labels NATURAL JOIN formatted_amounts
QUALIFY row_number() OVER (PARTITION BY record_label ORDER BY list_position) = 1
