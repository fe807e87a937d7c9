-- The quarters under which anything was landed, numbered along the calendar.
SELECT archive_quarter, archive_quarter[:4]::INT * 4 + archive_quarter[6]::INT AS quarter_number
FROM (
    SELECT archive_quarter FROM submissions
    UNION SELECT archive_quarter FROM reporting_owners
    UNION SELECT archive_quarter FROM nonderiv_trans
)
