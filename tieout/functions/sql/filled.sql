-- Neither null, nor empty, nor only spaces.
coalesce(trim($text, ' '), '') <> ''
