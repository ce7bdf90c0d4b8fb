"""DuckDB reference queries for ``encodings``."""

from tabvote.plans.passengers_sql import IMPUTED_PASSENGERS, MESSAGES

_NUMERIC = ("age", "fare", "family_size", "is_alone")
_CATEGORICAL = ("pclass", "sex", "embarked", "title", "deck")


def _vocabulary_sql(feature: str, value_expr: str) -> str:
    return f"""
    SELECT '{feature}' AS feature, value::VARCHAR AS category, row_number() OVER (ORDER BY value) - 1 AS code,
           count(*) OVER () AS cardinality, row_number() OVER (ORDER BY count(*) DESC, value) = 1 AS is_mode
    FROM (SELECT {value_expr} AS value FROM train) WHERE value IS NOT NULL GROUP BY value
    """


_ENCODING_CTES = f"""
WITH features AS MATERIALIZED ({IMPUTED_PASSENGERS}),
     train AS (FROM features WHERE is_train),
     vocabulary AS MATERIALIZED (
         {"UNION ALL".join(_vocabulary_sql(feature, feature) for feature in _CATEGORICAL)}
         UNION ALL {_vocabulary_sql("ticket", "nullif(ticket, '')")}
     )
"""

# SQL expression templates: {0} is the feature name and r is the input table alias.
_SCALED = """(r.{0} - (SELECT avg({0}) FROM train))
             / (SELECT CASE WHEN min({0}) = max({0}) THEN 1 ELSE stddev_pop({0}) END FROM train)"""
_CODE = (
    "(SELECT code FROM vocabulary WHERE feature = '{0}' AND category = r.{0}::VARCHAR)"
)
_MODE_CODE = "(SELECT code FROM vocabulary WHERE feature = '{0}' AND is_mode)"
_CARDINALITY = "(SELECT count(*) FROM vocabulary WHERE feature = '{0}')"
_ONE_HOT = """(SELECT list((category IS NOT DISTINCT FROM r.{0}::VARCHAR)::INTEGER ORDER BY code)
                  FROM vocabulary WHERE feature = '{0}')"""


def _format_per_feature(
    template: str, features: tuple[str, ...] = _CATEGORICAL, separator: str = ", "
) -> str:
    return separator.join(map(template.format, features))


VOCABULARY = (
    f"{_ENCODING_CTES} SELECT feature, category, code, cardinality FROM vocabulary"
)

UNSEEN_CATEGORIES = f"""{_ENCODING_CTES},
     scoring AS (SELECT {_format_per_feature("{0}::VARCHAR AS {0}")} FROM features WHERE NOT is_train),
     cells AS (UNPIVOT scoring ON COLUMNS(*) INTO NAME feature VALUE category),
     modes AS (SELECT feature, category AS replacement FROM vocabulary WHERE is_mode)
SELECT feature, category, count(*) AS score_rows, replacement
FROM cells ANTI JOIN vocabulary USING (feature, category) JOIN modes USING (feature) GROUP BY ALL
"""

SCALED_NUMBERS = f"{_ENCODING_CTES} SELECT is_train, passenger_id, {_format_per_feature(_SCALED + ' AS {0}', _NUMERIC)} FROM features r"

ORDINAL_CODES = f"""{_ENCODING_CTES}
SELECT is_train, passenger_id, {_format_per_feature("coalesce(" + _CODE + ", -1)::INTEGER AS {0}_code")},
       coalesce({_CODE.format("ticket")}, -1) AS ticket_code
FROM features r
"""

MESSAGE_CODES = f"""{_ENCODING_CTES}
SELECT message_id, {_format_per_feature("coalesce(" + _CODE + ", " + _MODE_CODE + ")::INTEGER AS {0}_code")},
       {_format_per_feature("(" + _CODE + " IS NULL)::INTEGER", separator=" + ")} AS replaced
FROM ({MESSAGES}) r
"""

MESSAGE_INDICATORS = f"{_ENCODING_CTES} SELECT message_id, {_format_per_feature(_ONE_HOT + ' AS {0}_hot')} FROM ({MESSAGES}) r"

DESIGN_MATRIX = f"""{_ENCODING_CTES}
SELECT is_train, passenger_id, survived,
       [{_format_per_feature(_SCALED, _NUMERIC)}] || ({_format_per_feature(_ONE_HOT, separator=" || ")})::DOUBLE[] AS features
FROM features r
"""

TREE_FEATURES = f"""{_ENCODING_CTES}
SELECT is_train, passenger_id, survived,
       [{", ".join(_NUMERIC)}, {_format_per_feature("coalesce(" + _CODE + ", " + _CARDINALITY + ")")}]::DOUBLE[] AS features
FROM features r
"""

PACKED_FEATURES = f"""{_ENCODING_CTES}
SELECT is_train, passenger_id, [{_format_per_feature(_SCALED, _NUMERIC)}]::FLOAT[] AS x_num,
       [{_format_per_feature("coalesce(" + _CODE + ", " + _MODE_CODE + ")")}] AS x_cat, survived::FLOAT AS y
FROM features r
"""
