"""DuckDB reference query for gain importance in :mod:`rentloom.plans.explanation`."""

GAIN_IMPORTANCE = """
SELECT feature, (row_number() OVER (ORDER BY avg(gain) DESC NULLS LAST, feature))::INT AS ordinal,
       count(*) AS n_splits, avg(gain) AS importance
FROM (SELECT unnest(nodes, recursive := true) FROM saved_model)
WHERE feature IS NOT NULL GROUP BY feature"""
