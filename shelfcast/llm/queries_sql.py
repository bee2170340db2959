"""DuckDB queries for the corpus reports that can be expressed in SQL. They assume that ``doc_id`` is unique."""

EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept, text_sha256
FROM hashed
WINDOW same AS (PARTITION BY text_sha256)
"""

TOP_INNER_PRODUCTS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS entries
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.entries, other.entries)::BIGINT AS score
    FROM whole query JOIN whole other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5"""
