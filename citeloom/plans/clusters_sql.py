"""DuckDB reference SQL for the clustering queries that have an exact, deterministic result."""

from citeloom.plans.text_sql import LABELLED_CORPUS, TFIDF_WEIGHTS

NEAREST_LABEL_CENTRES = f"""
WITH documents AS ({LABELLED_CORPUS}),
vectors AS ({TFIDF_WEIGHTS}),
sizes AS (SELECT label AS cluster, count(*) AS n_docs FROM documents GROUP BY ALL),
centres AS (
    SELECT cluster, term, sum(weight / n_docs) AS entry
    FROM vectors JOIN documents USING (doc_id) JOIN sizes ON cluster = label
    GROUP BY ALL),
distances AS (
    SELECT doc_id, label, cluster,
           coalesce(own, 0) + coalesce(centre, 0) - 2 * coalesce(product, 0) AS distance
    FROM (SELECT doc_id, label, cluster FROM documents, sizes)
    LEFT JOIN (SELECT doc_id, sum(weight ** 2) AS own FROM vectors GROUP BY ALL) USING (doc_id)
    LEFT JOIN (SELECT cluster, sum(entry ** 2) AS centre FROM centres GROUP BY ALL) USING (cluster)
    LEFT JOIN (SELECT doc_id, cluster, sum(weight * entry) AS product
               FROM vectors JOIN centres USING (term) GROUP BY ALL) USING (doc_id, cluster)
    QUALIFY distance <= min(distance) OVER (PARTITION BY doc_id) + 1e-9)
SELECT doc_id, label, min(cluster) AS cluster,
       if(min(distance) < 1e-9, 0, min(distance)) AS sq_distance
FROM distances
GROUP BY doc_id, label
"""

GROUPING_HOMOGENEITY = """
WITH members AS (
    SELECT pub_types,
           unnest(['nlm_unique_id', 'language', 'country', 'source_file']) AS column_name,
           unnest([nlm_unique_id, language, country, source_file]) AS cluster
    FROM articles
    WHERE pub_types <> '' AND article_title <> ''),
surprises AS (
    SELECT *,
           ln(count(*) OVER (PARTITION BY column_name, cluster)
              / count(*) OVER (PARTITION BY column_name, cluster, pub_types)) AS given_cluster,
           ln(count(*) OVER (PARTITION BY column_name)
              / count(*) OVER (PARTITION BY column_name, pub_types)) AS overall
    FROM members),
scores AS (
    SELECT column_name, count(DISTINCT [cluster]) AS n_clusters,
           if(sum(overall) = 0, 1, 1 - sum(given_cluster) / sum(overall)) AS score
    FROM surprises
    GROUP BY ALL)
SELECT column_name, n_clusters, if(score < 1e-9, 0, score) AS homogeneity FROM scores
"""
