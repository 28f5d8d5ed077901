"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

QUALITY_LEDGER_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM places WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (
    FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM repeats, range(3) AS steps(step) GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len(regexp_extract_all(body, '[^\p{L}\p{M}\x20\x09-\x0D]')) AS n_non_letters
    FROM texts LEFT JOIN covered USING (doc_id))
SELECT *, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    (n_words < 50)::BIGINT + 2 * (2 * n_repeat_words > n_words)::INT
        + 4 * (10 * n_symbols > n_words)::INT + 8 * (2 * n_dup_lines > n_lines)::INT
        + 16 * (word_chars < 2 * n_words)::INT + 32 * (word_chars > 15 * n_words)::INT
        + 64 * (2 * n_capitals > word_chars - n_non_letters)::INT
        + 128 * (2 * n_non_letters > word_chars)::INT AS failed_rules,
    failed_rules = 0 AS kept, 3 AS policy_version
FROM measured
"""
