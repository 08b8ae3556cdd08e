"""Reference DuckDB SQL for the similarity queries. It compares all pairs, so it is only suitable for small corpora."""


def _connected_components_sql(table: str, id_column: str, component_column: str) -> str:
    """Build SQL for each row's degree in `links`, the smallest id in its component, and whether that id is its own."""
    return f"""
    reached(id, root) AS (
        SELECT {id_column}, {id_column} FROM {table}
        UNION
        SELECT other, root FROM reached JOIN links USING (id) WHERE root < other
    ),
    roots AS (SELECT id, min(root) AS root FROM reached GROUP BY id),
    degrees AS (SELECT id, count(*) AS n_links FROM links GROUP BY id)
    SELECT id AS {id_column}, coalesce(n_links, 0) AS n_links, root AS {component_column}, root = id AS kept
    FROM roots LEFT JOIN degrees USING (id)"""


SHINGLE_CLASSES_SQL = r"""
    WITH RECURSIVE
    texts AS (SELECT doc_id AS id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents),
    words AS (SELECT id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    shingles AS (
        SELECT DISTINCT id, string_agg(word, ' ') OVER five AS shingle FROM words
        WINDOW five AS (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY place <= greatest(n - 4, 1)
    ),
    sets AS (SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles),
    links AS MATERIALIZED (
        SELECT a.id, b.id AS other FROM sets a JOIN sets b ON a.shingle = b.shingle AND a.id <> b.id
        GROUP BY a.id, b.id, a.size, b.size HAVING count(*) / (a.size + b.size - count(*)) >= 0.8
    ),""" + _connected_components_sql("documents", "doc_id", "class_id")

VECTOR_COMPONENTS_SQL = """
    WITH RECURSIVE
    vectors AS MATERIALIZED (
        SELECT vec_id AS id, label, len(embedding) AS size, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
    ),
    links AS MATERIALIZED (
        SELECT a.id, b.id AS other FROM vectors a JOIN vectors b USING (label, size)
        WHERE a.id <> b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
    ),""" + _connected_components_sql("embeddings", "vec_id", "component_id")
