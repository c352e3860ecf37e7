"""Brute-force DuckDB reference queries for the corpus jobs, or columns, with exact results."""

LINE_DEDUP = r"""
WITH lines AS (
    SELECT doc_id, line_no, line, row_number() OVER (ORDER BY doc_id, line_no) AS place,
           list_distinct(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS tokens
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
          FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents))
), firsts AS (
    SELECT min(place) AS place, list_sort(tokens) AS tokens FROM lines
    WHERE len(tokens) > 0 GROUP BY 2
), entries AS (
    SELECT place, len(tokens) AS size, unnest(tokens) AS token FROM firsts
), matched AS (
    SELECT a.place FROM entries a JOIN entries b USING (token)
    WHERE b.place < a.place AND 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
    GROUP BY a.place, b.place, a.size, b.size HAVING 9 * count(*) >= 4 * (a.size + b.size)
), judged AS (
    SELECT *, len(tokens) = 0 OR place IN (SELECT place FROM firsts EXCEPT FROM matched) AS stays
    FROM lines
)
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (stays), '')
       END AS text,
       count(*) FILTER (len(tokens) > 0) AS n_lines, count(*) FILTER (NOT stays) AS n_removed
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

NGRAM_JACCARD_JOIN = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT doc_id, place, n_words, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
        FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
                     generate_subscripts(words, 1) AS place FROM split))
    WHERE place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id != b.doc_id GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reached (doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

EMBEDDING_NEIGHBOURS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x != 0 FOR x IN embedding])
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_cosine_similarity(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""

LEXICAL_SEARCH = r"""
WITH terms AS (
    SELECT is_item, id, term, count(*) AS tf FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
              UNION ALL SELECT true, item_id, text FROM benchmark))
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY id) AS n_own,
           count(*) OVER (PARTITION BY term) AS df, sum(tf) OVER () AS n_terms,
           count(DISTINCT id) OVER () AS n_docs
    FROM terms WHERE NOT is_item
), scored AS (
    SELECT item.id AS item_id, doc_id, sum(
        item.tf * floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * p.tf // (1000 * p.tf + 8 * (25 + 75 * n_own * n_docs // n_terms)))
    )::BIGINT AS score
    FROM terms item JOIN postings p USING (term) WHERE is_item GROUP BY ALL
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
       doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""
