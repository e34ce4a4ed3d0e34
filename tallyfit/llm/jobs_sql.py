"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

QUALITY_RULES = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS phrase
    FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id
), line_counts AS (
    SELECT doc_id, length(line) AS size, count(*) AS n
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id, line
), lines AS (
    SELECT doc_id, sum(n - 1) AS n_repeats, sum((n - 1) * size) AS repeat_size, sum(n * size) AS total_size
    FROM line_counts GROUP BY doc_id
), ledger AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_repeats, 0)::BIGINT AS n_dup_lines,
        coalesce(covered.n, 0) AS n_repeat_words,
        (n_words < 50)::BIGINT
            + 2 * (100 * n_repeat_words > 50 * n_words)::BIGINT
            + 4 * (10 * n_symbols > n_words)::BIGINT
            + 8 * (n_dup_lines > 1 AND 10 * repeat_size > 3 * total_size)::BIGINT
            + 16 * (word_chars < 2 * n_words OR word_chars > 12 * n_words)::BIGINT
            + 32 * (2 * len(regexp_extract_all(body, '\p{Lu}')) > word_chars)::BIGINT
            + 64 * (10 * length(regexp_replace(body, '[^\p{L}\p{M}]', '', 'g')) < 6 * word_chars)::BIGINT
            AS failure_bits
    FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN lines USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    failure_bits = 0 AS kept, failure_bits, 'v2' AS policy_version
FROM ledger
"""
