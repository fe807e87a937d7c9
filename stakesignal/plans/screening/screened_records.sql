-- uses: records_of_types
FROM records_of_types WHERE capacity_signal_score >= 50
