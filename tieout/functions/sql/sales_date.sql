-- Text read as a date and time, month first where ambiguous, or null.
CASE
    WHEN regexp_full_match($text, ' *\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)? *')
        THEN try_strptime(trim($text, ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
    WHEN regexp_full_match($text, ' *\d\d?-[A-Za-z]{3}-(\d\d|\d{4}) *')
        THEN try_strptime(regexp_replace(trim($text, ' '), '-(\d\d)$', '-20\1'), '%d-%b-%Y')
    WHEN regexp_full_match($text, ' *\d\d?/\d\d?/\d{4} *')
        THEN try_strptime(trim($text, ' '), ['%m/%d/%Y', '%d/%m/%Y'])
END
