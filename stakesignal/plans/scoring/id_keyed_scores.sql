-- uses: facts_by_ids as grouped_facts, scored
SELECT rptownercik, issuercik, person_name, owner_type, company_name, name_count, COLUMNS('_value$'),
       transaction_count, filing_count, role_score, capacity_signal_score, capacity_tier
FROM scored
