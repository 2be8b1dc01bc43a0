"""Independent DuckDB reference SQL defining the expected results of some queries over the `documents` table."""

QUALITY_VERDICTS = r"""
WITH docs AS (
    SELECT doc_id, source, text, md5(text) AS page,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_words,
           lower(regexp_replace(line, '[\x09-\x0D\pZ\pP\pN]+', '', 'g')) AS form
    FROM (SELECT doc_id, source, page, unnest(string_split(text, chr(10))) AS line FROM docs)
), counted_lines AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, form) AS n_pages,
           count(DISTINCT page) OVER (PARTITION BY source) AS host_pages,
           form != '' AND n_pages > least(10000, greatest(4, 0.03 * host_pages)) AS frequent
    FROM lines
), voting_lines AS (
    SELECT *, if(100 * sum(strlen(line) * frequent::INT) OVER own >= 80 * sum(strlen(line)) OVER own, '', page) AS voter
    FROM counted_lines WINDOW own AS (PARTITION BY doc_id)
), judged_lines AS (
    SELECT *, count(DISTINCT voter) OVER (PARTITION BY source, form) AS n_voters,
           frequent AND n_voters > least(10000, greatest(4, 0.03 * host_pages)) AS removed
    FROM voting_lines
), per_document AS (
    SELECT doc_id, count(*) FILTER (n_words > 0) - count(DISTINCT line) FILTER (n_words > 0) AS dup_lines,
           count(*) FILTER (removed) AS removed_lines, sum(n_words) FILTER (removed) AS removed_words
    FROM judged_lines GROUP BY doc_id
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS five
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
), repeats AS (
    SELECT doc_id, count(DISTINCT place - back) AS repeat_words
    FROM (SELECT * FROM windows WHERE place >= 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
         range(5) r(back)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           coalesce(dup_lines, 0) AS n_dup_lines,
           coalesce(repeat_words, 0) AS n_repeat_words,
           coalesce(removed_lines, 0) AS n_removed_lines,
           coalesce(removed_words, 0)::BIGINT AS n_removed_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           n_words - n_removed_words AS n_left,
           n_removed_words > 0 AND (n_left < 10 OR 100 * n_left < 30 * n_words) AS depleted
    FROM docs LEFT JOIN per_document USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT (base_failed OR depleted) AS kept, depleted, n_removed_lines, n_removed_words
FROM measured
"""

BOILERPLATE_REMOVAL = r"""
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS form
    FROM (
        SELECT doc_id, source, page, unnest(string_split(text, chr(10))) AS line,
               generate_subscripts(string_split(text, chr(10)), 1) AS place
        FROM (SELECT *, md5(text) AS page FROM documents)
    )
), judged AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, form) AS n_pages,
           form != '' AND n_pages >= 3 AND n_pages / count(DISTINCT page) OVER (PARTITION BY source) > 0.01 AS dropped
    FROM lines
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text,
           count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped_lines
    FROM judged GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped_lines, 0) AS n_dropped_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

REPEATED_PASSAGES = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS passage FROM words
), repeats AS (
    SELECT *, place >= 13 AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place DESC ROWS 12 PRECEDING) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
