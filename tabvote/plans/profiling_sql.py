"""DuckDB reference queries for the exact statistics in ``profiling``."""

from tabvote.plans.passengers_sql import PASSENGERS

NULL_PROFILE = f"""
WITH flags AS (
    SELECT CASE WHEN is_train THEN 'passengers_train' ELSE 'passengers_score' END AS table_name,
           COLUMNS('^(pclass|sibsp|parch)$') IS NULL,
           coalesce(COLUMNS('^(full_name|sex|ticket|cabin|embarked)$'), '') = '',
           seen_age IS NULL AS age,
           seen_fare IS NULL AS fare
    FROM ({PASSENGERS})
)
SELECT table_name, coalesce(name, 'total') AS column_name, count(*) AS cells, count(*) FILTER (value) AS missing
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE table_name))
GROUP BY GROUPING SETS ((table_name, name), (table_name))
"""

TITLE_COUNTS = f"""
SELECT coalesce(raw_title, '(none)') AS raw_title, title,
       count(*) FILTER (is_train) AS train_rows, count(*) FILTER (NOT is_train) AS score_rows
FROM ({PASSENGERS}) GROUP BY ALL
"""


def _mode_sql(column: str) -> str:
    return f"""
    SELECT '{column}' AS column_name, first({column}::VARCHAR ORDER BY n DESC, {column}) AS mode_value,
           coalesce(max(n), 0) AS mode_rows, coalesce(sum(n), 0)::BIGINT AS observed
    FROM (SELECT {column}, count(*) AS n FROM ({PASSENGERS}) WHERE {column}::VARCHAR <> '' GROUP BY ALL)
    """


COLUMN_MODES = "UNION ALL".join(
    map(_mode_sql, ("pclass", "sex", "embarked", "cabin", "ticket", "full_name"))
)

GROUP_MEDIANS = f"""
WITH passengers AS ({PASSENGERS})
SELECT pclass, title, count(*) AS group_rows, count(seen_age) AS observed, median(seen_age) AS median_age,
       coalesce(median_age, (SELECT median(seen_age) FROM passengers)) AS fill_age
FROM passengers GROUP BY pclass, title
"""

GLOBAL_MEDIANS = "UNION ALL".join(
    f"""
    SELECT '{column}' AS column_name, '{origin}' AS origin, count(seen_{column}) AS observed,
           median(seen_{column}) AS median_value
    FROM ({PASSENGERS}) WHERE {condition}
    """
    for column in ("age", "fare")
    for origin, condition in (
        ("train", "is_train"),
        ("score", "NOT is_train"),
        ("all", "true"),
    )
)
