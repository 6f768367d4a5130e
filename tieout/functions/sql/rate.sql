-- Text read as a tax rate, or null.
CASE WHEN regexp_full_match($text, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
    THEN try_cast(try_cast(trim($text, ' ') AS DECIMAL(38, 3)) AS DECIMAL(7, 3))
END
