"""Citation graph queries in DuckDB SQL."""

WHITESPACE_PATTERN = r"[\t-\r\x85\p{Z}]"


def _trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def _edge_weights_sql(edges_sql: str, by: str = "source") -> str:
    return (
        f"SELECT *, 1.0 / count(*) OVER (PARTITION BY {by}) AS share FROM ({edges_sql})"
    )


CITATION_EDGES = f"""
SELECT source_file, {_trim_sql("pmid")} AS source, {_trim_sql("piece")} AS target
FROM (SELECT source_file, pmid, unnest(string_split(reference_ids, ',')) AS piece FROM articles)
WHERE regexp_full_match({_trim_sql("piece")}, '[0-9]+')
"""

CLEAN_EDGE_FILES = """
SELECT source_file, nullif(source_id, '') AS source, target_id AS target
FROM edges
WHERE regexp_full_match(target_id, '[0-9]+')
"""

DISTINCT_EDGES = f"""
SELECT source, target, count(*) AS n_rows, count(DISTINCT source_file) AS n_files
FROM ({CLEAN_EDGE_FILES})
WHERE source IS NOT NULL
GROUP BY ALL
"""

ADJACENCY_LISTS = f"""
SELECT source AS node, list(target ORDER BY target) AS neighbors, count(*) AS out_degree
FROM ({DISTINCT_EDGES})
GROUP BY ALL
"""

CO_CITED_PAPERS = f"""
WITH pairs AS ({DISTINCT_EDGES}), shared AS (
    SELECT a.target AS node, b.target AS related, count(*) AS n_shared
    FROM pairs a JOIN pairs b ON a.source = b.source AND a.target <> b.target
    GROUP BY ALL
)
SELECT node, row_number() OVER (PARTITION BY node ORDER BY n_shared DESC, related)::INT AS place,
       related, n_shared
FROM shared
QUALIFY place <= 10
"""

CITATION_DEGREES = f"""
WITH pairs AS ({DISTINCT_EDGES})
SELECT node, sum(cited)::BIGINT AS in_degree, sum(1 - cited)::BIGINT AS out_degree,
       bool_or(is_loop) AS cites_itself
FROM (SELECT source AS node, 0 AS cited, source = target AS is_loop FROM pairs
      UNION ALL SELECT target, 1, false FROM pairs)
GROUP BY ALL
"""

PAGERANK_STEP = f"""
SELECT target AS node, sum(share) AS rank FROM ({_edge_weights_sql(DISTINCT_EDGES)}) GROUP BY ALL
"""

TOP_TEN = f"""
SELECT row_number() OVER (ORDER BY round(rank, 6) DESC, node)::INT AS place, node, rank
FROM ({PAGERANK_STEP})
QUALIFY place <= 10
"""

RANK_CONTRIBUTIONS = f"""
SELECT source, target, share, share / sum(share) OVER (PARTITION BY target) AS part_of_rank
FROM ({_edge_weights_sql(DISTINCT_EDGES)})
"""

_DAMPED_STEP = """
ranks{after} AS MATERIALIZED (
    SELECT node, 0.15 + 0.85 * (coalesce(inflow, 0) + (
        SELECT coalesce(sum(rank) FILTER (node NOT IN (SELECT source FROM links)), 0) / count(*)
        FROM ranks{before})) AS rank
    FROM ranks0 LEFT JOIN (
        SELECT target AS node, sum(rank * share) AS inflow
        FROM links JOIN ranks{before} ON node = source
        GROUP BY target) USING (node))
"""

PAGERANK_DAMPED = f"""
WITH links AS MATERIALIZED ({_edge_weights_sql(DISTINCT_EDGES)}),
ranks0 AS MATERIALIZED (SELECT DISTINCT unnest([source, target]) AS node, 1e0 AS rank FROM links),
{", ".join(_DAMPED_STEP.format(before=step, after=step + 1) for step in range(10))}
SELECT node, rank FROM ranks10
"""

_PUBLICATIONS_AND_RANKS = f"""
publications AS (
    SELECT pmid, pub_types, article_title, coalesce(nullif(nlm_unique_id, ''), '0') AS journal
    FROM articles
    QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY source_file DESC, doc_id DESC) = 1),
links AS ({_edge_weights_sql(f"SELECT DISTINCT source, target FROM ({CITATION_EDGES})")}),
ranks AS (SELECT target AS pmid, count(*) AS n_citers, sum(share) AS rank FROM links GROUP BY ALL)
"""

TOP_RANKED_ARTICLES = f"""
WITH {_PUBLICATIONS_AND_RANKS}
SELECT pub_types,
       row_number() OVER (PARTITION BY pub_types ORDER BY round(rank, 6) DESC, pmid)::INT AS place,
       pmid, article_title, n_citers, rank
FROM publications JOIN ranks USING (pmid)
WHERE pub_types <> ''
QUALIFY place <= 10
"""

JOURNAL_RANKS = f"""
WITH {_PUBLICATIONS_AND_RANKS}
SELECT journal, count(*) AS n_articles, count(rank) AS n_cited,
       coalesce(sum(n_citers), 0)::BIGINT AS n_citations, coalesce(sum(rank), 0) AS total_rank
FROM publications LEFT JOIN ranks USING (pmid)
GROUP BY ALL
"""

JOURNAL_CITATION_FLOWS = f"""
WITH {_PUBLICATIONS_AND_RANKS}
SELECT coalesce(citing.journal, '0') AS citing_journal,
       coalesce(cited.journal, '0') AS cited_journal,
       count(*) AS n_citations, sum(share) AS weight
FROM links
LEFT JOIN publications citing ON citing.pmid = source
LEFT JOIN publications cited ON cited.pmid = target
GROUP BY ALL
"""

EDGES_OF_LINES = """
SELECT *
FROM (SELECT file_name, arrived_at, line_no,
             split_part(line_text, ',', 1) AS source, split_part(line_text, ',', 2) AS target
      FROM edge_lines)
WHERE source <> '' AND target <> '' AND NOT (source = 'Source' AND target = 'Target')
"""

_BATCH_PAIRS = f"""
SELECT DISTINCT (epoch_us(arrived_at) // 20000000 + 1) * 20000 AS batch_ms, source, target
FROM ({EDGES_OF_LINES})
"""

BATCH_RANKS = f"""
SELECT batch_ms, target AS node, sum(share) AS rank
FROM ({_edge_weights_sql(_BATCH_PAIRS, by="batch_ms, source")})
GROUP BY ALL
"""

BATCH_TOP_TEN = f"""
SELECT batch_ms,
       row_number() OVER (PARTITION BY batch_ms ORDER BY round(rank, 6) DESC, node)::INT AS place,
       node, rank
FROM ({BATCH_RANKS})
QUALIFY place <= 10
"""

RANK_HISTORY = f"""
SELECT node, count(*) AS n_batches, min(batch_ms) AS first_batch_ms, max(batch_ms) AS last_batch_ms,
       sum(rank) AS total_rank, max(rank) AS peak_rank, arg_max(rank, batch_ms) AS last_rank
FROM ({BATCH_RANKS})
GROUP BY ALL
"""

CUMULATIVE_RANKS = f"""
SELECT target AS node, count(*) AS n_citers, sum(share) AS rank
FROM ({_edge_weights_sql(f"SELECT DISTINCT source, target FROM ({EDGES_OF_LINES})")})
GROUP BY ALL
"""
