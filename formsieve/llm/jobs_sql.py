"""DuckDB queries for the corpus jobs whose results can be expressed in SQL."""

EXACT_DUPLICATES = r"""
WITH normal AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id IS NOT DISTINCT FROM min(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM normal WINDOW equal AS (PARTITION BY text)
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n + b.n - common)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = one)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

ORDERED_TURNS = """
SELECT conv_id, coalesce(role, '') AS role, coalesce(text, '') AS text, row_number() OVER (
    PARTITION BY conv_id ORDER BY turn NULLS FIRST, coalesce(role, ''), coalesce(text, '')) AS position
FROM conversations WHERE conv_id IS NOT NULL
"""

# Nodes of the prefix trie built from ``turns``. Every conversation in ``listed`` belongs to at least the root node.
TRIE_NODES = """
WITH paths AS (
    SELECT conv_id, coalesce(list((role, text) ORDER BY position) FILTER (position IS NOT NULL), []) AS path
    FROM listed LEFT JOIN turns USING (conv_id) GROUP BY conv_id),
members AS (
    SELECT conv_id, depth, path[:depth] AS prefix, depth = len(path) AS ends
    FROM (SELECT *, unnest(range(len(path) + 1)) AS depth FROM paths)),
nodes AS (
    SELECT prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
        (count(*) - 1) * coalesce(length(prefix[depth][2]), 0) AS saved,
        sha256(coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (ends), '')) AS ends_sha256
    FROM members GROUP BY prefix, depth),
family AS (
    SELECT *,
        (SELECT count(*) FROM nodes c WHERE c.depth = n.depth + 1 AND c.prefix[:c.depth - 1] = n.prefix) AS n_children,
        (SELECT conv_id FROM nodes p WHERE p.depth = n.depth - 1 AND p.prefix = n.prefix[:n.depth - 1]) AS parent
    FROM nodes n),
subtrees AS (
    SELECT prefix[:top] AS prefix, count(*) FILTER (n_children = 0) AS n_leaves, sum(saved)::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS top FROM family) GROUP BY 1)
SELECT conv_id, depth, parent AS parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256
FROM family JOIN subtrees USING (prefix)
"""

SHARED_PREFIXES = f"""
WITH turns AS ({ORDERED_TURNS}), listed AS (SELECT DISTINCT conv_id FROM turns) SELECT * FROM ({TRIE_NODES})
"""

CHAT_DIGESTS = r"""
WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS said,
        string_agg(IF(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS trained
    FROM turns GROUP BY conv_id)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(trained) AS loss_chars, sha256(trained) AS loss_sha256,
    length(said) + n_turns * (length('<turn><text></turn>') - 1)
        + len(regexp_extract_all(said, '\\|</?turn>|<text>')) AS formatted_chars
FROM joined
"""
