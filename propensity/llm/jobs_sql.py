"""DuckDB SQL for the corpus jobs that do not depend on hash-based sampling or a model."""

from propensity.llm.quality_rules import BOILERPLATE_PHRASES

EXACT_DEDUP = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
    count(*) OVER (PARTITION BY bare) AS group_size,
    row_number() OVER best_first = 1 AS kept, sha256(bare) AS text_sha256
FROM normalised
WINDOW best_first AS (PARTITION BY bare ORDER BY n_chars DESC, doc_id NULLS LAST)
"""

LINE_QUALITY = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT row, start, word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward
        || ' ' || lead(word, 3) OVER onward || ' ' || lead(word, 4) OVER onward AS phrase
    FROM (SELECT row, unnest(range(len(words))) AS start, unnest(words) AS word FROM docs)
    WINDOW onward AS (PARTITION BY row ORDER BY start)
    QUALIFY phrase IS NOT NULL
), repeats AS (
    SELECT row, count(DISTINCT start + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row, phrase) > 1), range(5) AS _(step)
    GROUP BY row
), lines AS (
    SELECT row, line, count(*) AS copies, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
        length(array_to_string(words, '')) AS chars, greatest(1, len(words) / 4) AS allowed
    FROM (SELECT row, unnest(string_split(body, chr(10))) AS line FROM docs)
    GROUP BY row, line
), judged AS (
    SELECT row, copies, chars, CASE
        WHEN len(regexp_extract_all(line, '[|»›·•]')) > allowed THEN 'navigation'
        WHEN len(words) <= 30 AND regexp_matches(line, '(?i){"|".join(BOILERPLATE_PHRASES)}')
            THEN 'boilerplate'
        WHEN NOT regexp_matches(line, '[.!?…؟।:;]["''”’»)\]]*([\x20\x09-\x0D]|$)|[。！？]')
            OR len(regexp_extract_all(line, '[#*$%&|<>]|[!?][!?]+')) > allowed THEN 'punctuation'
        END AS fault
    FROM lines WHERE len(words) > 0
), totals AS (
    SELECT row, sum(copies * chars) AS chars, sum(copies - 1) AS dup_lines,
        sum(if(fault IS NULL, chars, 0)) AS clean_chars,
        sum(if(fault = 'navigation', copies, 0)) AS navigation,
        sum(if(fault = 'boilerplate', copies, 0)) AS boilerplate,
        sum(if(fault = 'punctuation', copies, 0)) AS punctuation,
        sum(if(fault IS NULL, copies - 1, 0)) AS repeated
    FROM judged GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    coalesce(dup_lines, 0)::BIGINT AS n_dup_lines, coalesce(repeats.n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND 2 * clean_chars >= chars AS kept,
    coalesce((chars - clean_chars) / chars, 0) AS lost_share,
    coalesce(navigation, 0)::BIGINT AS n_navigation_lines,
    coalesce(boilerplate, 0)::BIGINT AS n_boilerplate_lines,
    coalesce(punctuation, 0)::BIGINT AS n_punctuation_lines,
    coalesce(repeated, 0)::BIGINT AS n_repeated_lines
FROM docs LEFT JOIN totals USING (row) LEFT JOIN repeats USING (row)
"""
