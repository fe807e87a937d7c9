-- The saved screens, and whether all their patterns are valid.
SELECT *, try(regexp_matches('', coalesce(search_name, ''))) IS NOT NULL
      AND try(regexp_matches('', coalesce(search_company, ''))) IS NOT NULL
      AND try(regexp_matches('', coalesce(search_ticker, ''))) IS NOT NULL AS is_valid
FROM saved_screens
