-- Each document's text statistics, and what is left of it without its source's frequent lines.
WITH
texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS word FROM texts),
windows AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS three
    FROM placed QUALIFY len(three) = 3),
repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest([start, start + 1, start + 2]) AS place FROM repeated)
    GROUP BY doc_id),
lines AS (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line FROM texts),
doubles AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id),
normalised AS (
    SELECT *, regexp_extract_all(
        lower(regexp_replace(line, '[0-9]+', '0', 'g')), '[\pL\pM\pN]+') AS wording
    FROM lines WHERE regexp_matches(line, '[\pL\pN]')),
boilerplate AS (
    SELECT doc_id, line FROM normalised
    QUALIFY count(DISTINCT doc_id) OVER (PARTITION BY source, wording)
            > greatest(4, 0.002 * count(DISTINCT doc_id) OVER (PARTITION BY source))),
removals AS (
    SELECT doc_id, count(*) AS n_lines_removed, sum(length(line) + 1)::BIGINT AS chars_removed
    FROM boilerplate GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(n_lines_removed, 0) AS n_lines_removed, length(text) AS chars,
           greatest(length(text) - coalesce(chars_removed, 0), 0) AS chars_left
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN doubles USING (doc_id)
    LEFT JOIN removals USING (doc_id)),
judged AS (
    SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           n_lines_removed > 0 AND chars_left < greatest(100, 0.4 * chars) AS depleted
    FROM measured)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND NOT depleted AS kept, n_lines_removed, chars_left, depleted
FROM judged
