"""DuckDB versions of the topic queries that can be expressed in SQL."""

DOMINANT_TOPICS = """
SELECT mix_id, (list_position(weights, list_max(weights)) - 1)::INT AS topic,
       list_max(weights) AS weight
FROM topic_mixes
WHERE len(weights) = 10
  AND len([w FOR w IN weights IF w BETWEEN 0 AND 1]) = 10
  AND list_max(weights) > 0.35
"""
