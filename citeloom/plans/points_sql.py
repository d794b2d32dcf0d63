"""DuckDB versions of the point queries that can be expressed in SQL."""

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

POINTS = f"""
SELECT point_id, file_name, try_cast(fields[1] AS DOUBLE) AS x, try_cast(fields[2] AS DOUBLE) AS y
FROM (SELECT *, regexp_extract_all(line_text, '[^ ]+') AS fields FROM point_lines)
WHERE regexp_full_match(line_text, ' *{_NUMBER_PATTERN} +{_NUMBER_PATTERN} *') AND isfinite(x) AND isfinite(y)
"""

EXPORTED_POINTS = f"SELECT x, y FROM ({POINTS})"
