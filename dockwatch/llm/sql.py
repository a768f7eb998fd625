"""What some corpus queries return, stated independently in DuckDB SQL. The tests compare the two."""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT row_number() OVER () AS entry, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (FROM documents ORDER BY doc_id, text)
),
windows AS (
    SELECT entry, start, string_agg(word, ' ') OVER ahead AS sequence
    FROM (SELECT entry, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
    WINDOW ahead AS (PARTITION BY entry ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5
),
repeats AS (
    SELECT entry, count(DISTINCT place) AS covered
    FROM (
        SELECT entry, unnest(range(start, start + 5)) AS place
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY entry, sequence) > 1)
    )
    GROUP BY entry
),
measured AS (
    SELECT doc_id, len(words) AS n_words, list_unique(words) AS n_distinct, len(lines) AS n_lines,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        CAST(len(lines) - list_unique(lines) AS BIGINT) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        length(regexp_replace(body, '[^\pL\pM]', '', 'g')) AS n_letters,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals
    FROM texts LEFT JOIN repeats USING (entry)
),
ledger AS (
    SELECT *, CAST(
        if(n_words < 10, 1, 0) + if(5 * n_repeat_words > n_words, 2, 0) + if(10 * n_symbols > word_chars, 4, 0)
        + if(2 * n_dup_lines > n_lines, 8, 0) + if(word_chars NOT BETWEEN 2 * n_words AND 20 * n_words, 16, 0)
        + if(2 * n_letters < word_chars, 32, 0) + if(5 * n_capitals > 3 * n_letters, 64, 0)
        + if(n_distinct * n_distinct < n_words, 128, 0) + if(n_words BETWEEN 10 AND 49, 256, 0) AS BIGINT
    ) AS failed_rules
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failed_rules & 3 > 0 AS base_failed,
    failed_rules & 255 = 0 AS kept, failed_rules, 'standard-1' AS policy
FROM ledger
"""

REPEATED_WORDS = r"""
WITH texts AS (
    SELECT row_number() OVER () AS entry, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM (FROM documents ORDER BY doc_id, text)
),
windows AS (
    SELECT *, if(count(*) OVER ahead = 20, string_agg(word, ' ') OVER ahead, NULL) AS sequence
    FROM (SELECT entry, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY entry ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
marked AS (
    SELECT entry, place, word, bool_or(repeats) OVER (PARTITION BY entry ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM (
        SELECT *, sequence IS NOT NULL AND rank() OVER (PARTITION BY sequence ORDER BY doc_id, place) > 1 AS repeats
        FROM windows
    )
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT entry, doc_id FROM texts) LEFT JOIN marked USING (entry)
GROUP BY entry, doc_id
"""
