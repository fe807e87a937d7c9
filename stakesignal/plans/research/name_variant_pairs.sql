-- uses: record_name_pairs as name_pairs, close_pairs
SELECT company_name, ticker, name_a, name_b, edits AS edit_distance, combined_value FROM close_pairs
