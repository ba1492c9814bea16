"""DuckDB reference queries for the parts of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER claims AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER claims = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW claims AS (PARTITION BY content ORDER BY code_points DESC, doc_id)
"""

# Water-filling allocation: sources reach their cap in order of cap / weight. The word budget per unit of weight
# is the maximum left for the uncapped sources, taken over every possible number of capped sources.
MIX_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER filling - source_size))
           / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
    FROM sources
    WINDOW filling AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING))
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
