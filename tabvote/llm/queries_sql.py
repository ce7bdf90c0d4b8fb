"""DuckDB SQL equivalents of reports in ``queries``."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id
FROM reached GROUP BY doc_id
"""

_NORMALISED_WORDS_SQL = rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words"

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (
    SELECT doc_id, {_NORMALISED_WORDS_SQL} FROM documents
), known AS (
    SELECT item_id::VARCHAR AS item, unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM (SELECT item_id, {_NORMALISED_WORDS_SQL} FROM benchmark) WHERE len(words) > 0
), passages AS (
    SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS first,
           unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS passage
    FROM texts, (SELECT DISTINCT len(passage) AS n FROM known)
), hits AS (
    SELECT doc_id, item, unnest(range(first, first + n)) AS word FROM passages JOIN known USING (passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""
