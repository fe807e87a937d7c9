-- uses: facet_values, screen_summary, ranked_view, search_records, signal_profiles
WITH lists AS (
    SELECT panel, list_position, person_name || ' — ' || company_name AS label, ticker AS detail, capacity_signal_score
    FROM (SELECT 'ranked' AS panel, * FROM ranked_view UNION ALL BY NAME SELECT 'search' AS panel, * FROM search_records)
)
FROM lists
UNION ALL
SELECT facet, list_position, facet_value, if(selected_by_default, 'selected', NULL), NULL FROM facet_values
UNION ALL
SELECT 'summary', unnest([1, 2, 3, 4]), unnest(['Records', 'Unique Owners', 'Companies', 'Top Score']),
       unnest([records_text, owners_text, companies_text, top_score_text]), NULL
FROM screen_summary
UNION ALL
SELECT 'profile', row_number() OVER (ORDER BY first_listed), label, total_text, capacity_signal_score
FROM signal_profiles
JOIN (SELECT label, min(list_position) AS first_listed FROM lists WHERE panel = 'ranked' GROUP BY label) ON label = record_label
