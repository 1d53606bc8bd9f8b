"""Brute-force DuckDB reference queries that compute expected results for the tests."""

BENCHMARK_LEAKS_SQL = r"""
WITH items AS (
    SELECT item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words,
        least(len(words), 5) AS width, row_number() OVER (ORDER BY item_id, text) AS item_no
    FROM (SELECT DISTINCT item_id, text FROM benchmark)
    WHERE len(words) > 0
), item_shingles AS (
    SELECT item_no, item_id, len(shingles) AS size, unnest(shingles) AS shingle
    FROM (
        SELECT *, list_distinct([
            array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
        ]) AS shingles
        FROM items
    )
), doc_shingles AS (
    SELECT doc_id, unnest(list_distinct([
        array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
    ])) AS shingle
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM documents),
        (SELECT DISTINCT width FROM items)
), matches AS (
    SELECT doc_id, item_id, count(*) / size AS share
    FROM doc_shingles JOIN item_shingles USING (shingle)
    GROUP BY doc_id, item_no, item_id, size
    HAVING 2 * count(*) >= size
)
SELECT doc_id, count(share) > 0 AS contaminated, coalesce(max(share), 0) AS containment,
    coalesce(list(item_id ORDER BY item_id NULLS FIRST) FILTER (share > 0), []) AS item_ids
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
"""

TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
    )
), judged AS (
    SELECT *, bare <> '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 5 AS is_gone
    FROM lines
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_gone) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_gone), '') AS rest
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, coalesce(rest, text) AS text, coalesce(n_lines, 0)::INT AS n_lines,
    coalesce(n_removed, 0)::INT AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

NEAR_COPIES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT doc_id, len(own) AS size, unnest(own) AS shingle
    FROM (
        SELECT doc_id, list_distinct([
            array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
        ]) AS own
        FROM texts
        WHERE len(words) > 0
    )
), links AS MATERIALIZED (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, there FROM reached JOIN links ON other = here
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
GROUP BY doc_id, size
"""
