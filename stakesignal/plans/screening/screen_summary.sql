-- uses: screened_records
SELECT count(*) AS record_count, count(DISTINCT person_name) AS owner_count, count(DISTINCT company_name) AS company_count,
       max(capacity_signal_score) AS top_score,
       format('{:,}', record_count) AS records_text, format('{:,}', owner_count) AS owners_text,
       format('{:,}', company_count) AS companies_text, coalesce(format('{:.1f}', top_score), 'N/A') AS top_score_text
FROM screened_records
