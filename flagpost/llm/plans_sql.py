"""Straightforward DuckDB SQL reference implementations of selected plans in :mod:`flagpost.llm.plans`."""

URL_VERDICTS = """
    WITH rules (rule_host, rule_path, rule_verdict) AS (VALUES
        ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')),
    urls AS (
        SELECT page_id, row_number() OVER () AS row_no,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
        FROM pages)
    SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(rule_verdict, 'allow') AS verdict
    FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC) = 1"""

NEAREST_VECTORS = """
    WITH vectors AS MATERIALIZED (
        SELECT vec_id, row_number() OVER () AS row_no,
               list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
        FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))
    SELECT query_id, (row_number() OVER (PARTITION BY row_no ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM (SELECT asking.row_no, asking.vec_id AS query_id, other.vec_id,
                 list_dot_product(asking.vector, other.vector)::BIGINT AS score
          FROM vectors AS asking JOIN vectors AS other ON asking.row_no <> other.row_no WHERE asking.vec_id % 20 = 0)
    QUALIFY rank <= 20"""
