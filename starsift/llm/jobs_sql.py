"""DuckDB reference queries for testing the corpus jobs that can be expressed in SQL."""

from starsift.llm.quality import STOP_WORDS

QUALITY_CHECKS_SQL = rf"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
positioned AS (SELECT row, unnest(words) AS word, unnest(range(len(words))) AS start FROM split),
windows AS (
    SELECT row, start, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS phrase
    FROM positioned WINDOW text AS (PARTITION BY row ORDER BY start)),
repeated AS (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row, phrase) > 1),
covered AS (
    SELECT row, count(DISTINCT place) AS n FROM (SELECT row, unnest(range(start, start + 3)) AS place FROM repeated)
    GROUP BY row),
counted AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           len([word FOR word IN words IF lower(word) IN {STOP_WORDS}]) AS stop_words, len(lines) AS n_lines,
           len([line FOR line IN lines IF regexp_matches(line, '^[ \t]*[-*•‣◦▪]')]) AS bullets,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)\r? *$')]) AS ellipses
    FROM split LEFT JOIN covered USING (row))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       [rule FOR rule IN [
           if(n_words < 50, 'n_words', NULL),
           if(word_chars / greatest(n_words, 1) NOT BETWEEN 2.5 AND 15, 'mean_word_length', NULL),
           if(n_symbols / greatest(n_words, 1) > 0.15, 'symbol_ratio', NULL),
           if(stop_words / greatest(n_words, 1) < 0.02, 'stop_word_ratio', NULL),
           if(n_repeat_words / greatest(n_words, 1) > 0.5, 'repeat_word_ratio', NULL),
           if(n_dup_lines / greatest(n_lines, 1) > 0.6, 'dup_line_ratio', NULL),
           if(bullets / greatest(n_lines, 1) > 0.9, 'bullet_line_ratio', NULL),
           if(ellipses / greatest(n_lines, 1) > 0.5, 'ellipsis_line_ratio', NULL)
       ] IF rule IS NOT NULL] AS failed_rules,
       len(failed_rules) = 0 AS kept
FROM counted"""
