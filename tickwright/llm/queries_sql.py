"""Brute-force DuckDB reference implementations of the corpus queries expressible in SQL."""

from tickwright.llm.batches import WORD_PATTERN
from tickwright.llm.quality_rules import STOP_WORDS

_WORDS_SQL = f"""
SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{WORD_PATTERN}') AS words
FROM documents
"""

RULE_VERDICTS = f"""
WITH texts AS (
    SELECT *, [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')]
           AS lines
    FROM ({_WORDS_SQL})
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
           unnest([words[i : i + 4] FOR i IN range(1, len(words) - 3)]) AS phrase
    FROM texts
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
         range(5) AS steps(step)
    GROUP BY doc_id
),
counts AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           len([w FOR w IN words IF list_contains({list(STOP_WORDS)}, lower(w))]) AS stop_words,
           len(lines) AS n_lines,
           len([l FOR l IN lines IF regexp_matches(l, '^[ \\t\\r]*([-*] .*\\S|•)')]) AS bullets,
           len([l FOR l IN lines IF regexp_matches(l, '(\\.\\.\\.|…)[ \\t\\r]*$')]) AS cut_off
    FROM texts LEFT JOIN repeats USING (doc_id)
),
judged AS (
    SELECT *, [name FOR name IN [
        if(n_words < 10, 'too_short', NULL),
        if(100 * n_repeat_words > 20 * n_words, 'repeated_phrases', NULL),
        if(word_chars NOT BETWEEN 2 * n_words AND 15 * n_words, 'word_length', NULL),
        if(10 * n_symbols > n_words, 'symbols', NULL),
        if(n_words >= 50 AND 50 * stop_words < n_words, 'few_stop_words', NULL),
        if(2 * n_dup_lines > n_lines, 'repeated_lines', NULL),
        if(10 * bullets > 9 * n_lines, 'bullet_lines', NULL),
        if(10 * cut_off > 3 * n_lines, 'cut_off_lines', NULL)
    ] IF name IS NOT NULL] AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       len(failed_rules) = 0 AS kept, failed_rules
FROM judged
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE grams AS (
    SELECT DISTINCT doc_id,
           unnest([words[i : i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS gram
    FROM ({_WORDS_SQL}) WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM grams),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.gram = b.gram AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS found FROM documents
    UNION
    SELECT links.doc_id, found FROM links JOIN reached ON links.other = reached.doc_id
)
SELECT doc_id, min(found) AS class_id,
       (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
       doc_id = min(found) AS kept
FROM reached GROUP BY doc_id
"""
