-- Text read as a day-first or ISO date, or null.
CASE WHEN regexp_full_match($text, ' *(\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?) *')
    THEN try_strptime(trim($text, ' '), ['%d/%m/%Y', '%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])::DATE
END
