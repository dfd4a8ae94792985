"""Reference DuckDB SQL for the duplicate reports. Assumes document ids are unique."""

_LOWERCASED_DOCS_SQL = """
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS text
    FROM documents
"""

EXACT_DUPLICATES_SQL = f"""
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
        doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
    FROM ({_LOWERCASED_DOCS_SQL}) WINDOW same AS (PARTITION BY text)
"""

NEAR_DUPLICATES_SQL = rf"""
    WITH RECURSIVE words AS (
        SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM ({_LOWERCASED_DOCS_SQL})
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
            greatest(len(words) - 4, 1) AS last_start
        FROM words
    ), shingles AS (
        SELECT DISTINCT doc_id, concat_ws(
            ' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text,
            lead(word, 4) OVER text
        ) AS shingle
        FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= last_start
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ), links AS (
        SELECT one, other
        FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
    ), reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
    )
    SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
    FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""
