-- ASCII letters upper-cased, other ASCII except digits removed; null if nothing is left.
nullif(
    translate(
        regexp_replace($text, '[\x00-/:-@\[-`{-\x7F]', '', 'g'),
        'abcdefghijklmnopqrstuvwxyz',
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ),
    ''
)
