-- uses: screen_matches
FROM (
    SELECT screen_id, row_number() OVER (PARTITION BY screen_id ORDER BY m.list_position) AS list_position,
           person_name, owner_type, company_name, ticker, capacity_signal_score, capacity_tier
    FROM screen_matches m
)
WHERE list_position <= 20
