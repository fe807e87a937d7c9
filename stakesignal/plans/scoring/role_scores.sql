-- uses: owner_rows
SELECT accession_number, rptownercik, is_officer, is_director, is_large_holder, is_other, role_score FROM owner_rows
