-- The prospects with their name key and upper-cased state.
-- uses: name_keys
SELECT p.*, name_key, CASE WHEN home_state NOT IN (FROM missing_tokens) THEN upper(home_state) END AS listed_state
FROM prospects p LEFT JOIN name_keys ON spelling = full_name
