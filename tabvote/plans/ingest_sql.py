"""DuckDB reference queries for ``ingest``."""

# A well-formed line yields twelve fields; unlabelled lines are padded with an empty label field.
_PARSED_FIELDS = """
WITH cut AS (
    SELECT *, regexp_extract_all(',' || line_text, ',("([^"]|"")*"?|[^,]*)', 1) AS raw FROM manifest_lines
), unquoted AS (
    SELECT *, [
        CASE WHEN field LIKE '"%' THEN replace(regexp_extract(field, '^"(([^"]|"")*)', 1), '""', '"') ELSE field END
        FOR field IN (CASE WHEN is_train THEN raw ELSE raw[:1] || [''] || raw[2:] END)
    ] AS texts
    FROM cut
)
SELECT file_name, is_train, line_no, line_text, [
    CASE WHEN text NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN text END FOR text IN texts
] AS f
FROM unquoted
"""


def _try_cast_integer(expr: str, data_type: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {data_type}) END"


def _try_cast_double(expr: str) -> str:
    is_decimal = f"regexp_full_match({expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_decimal} AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"


_OUTCOMES = f"""
SELECT file_name, is_train, {_try_cast_integer("f[1]", "BIGINT")} AS passenger_id, {_try_cast_integer("f[2]")} AS survived,
       {_try_cast_integer("f[3]")} AS pclass, f[4] AS full_name, f[5] AS sex, {_try_cast_double("f[6]")} AS age,
       {_try_cast_integer("f[7]")} AS sibsp, {_try_cast_integer("f[8]")} AS parch, f[9] AS ticket, {_try_cast_double("f[10]")} AS fare,
       f[11] AS cabin, f[12] AS embarked,
       CASE WHEN line_no = 1 THEN 'header'
            WHEN line_text = '' THEN 'empty'
            WHEN len(f) <> 12 THEN 'misshapen'
            WHEN passenger_id IS NOT NULL AND pclass IS NOT NULL AND sex IS NOT NULL AND sibsp IS NOT NULL
                 AND parch IS NOT NULL AND (f[6] IS NULL OR age IS NOT NULL) AND (f[10] IS NULL OR fare IS NOT NULL)
                 AND (NOT is_train OR survived IN (0, 1)) THEN 'accepted'
            ELSE 'bad' END AS outcome
FROM ({_PARSED_FIELDS})
"""

ACCEPTED_ROWS = f"SELECT * EXCLUDE (file_name, outcome) FROM ({_OUTCOMES}) WHERE outcome = 'accepted'"

LOAD_REPORT = f"""
SELECT file_name,
       count(*) FILTER (outcome <> 'header') AS data_lines,
       count(*) FILTER (outcome = 'empty') AS empty_lines,
       count(*) FILTER (outcome = 'misshapen') AS wrong_field_count,
       count(*) FILTER (outcome = 'bad') AS bad_value,
       count(*) FILTER (outcome = 'accepted') AS accepted
FROM ({_OUTCOMES}) GROUP BY file_name
"""

INFERRED_TYPES = f"""
WITH cells AS (
    SELECT file_name, is_train, unnest(f) AS text,
           unnest(['passenger_id', 'survived', 'pclass', 'full_name', 'sex', 'age', 'sibsp', 'parch', 'ticket',
                   'fare', 'cabin', 'embarked']) AS column_name
    FROM ({_PARSED_FIELDS}) WHERE line_no <> 1 AND len(f) = 12
)
SELECT file_name, column_name,
       CASE WHEN count({_try_cast_integer("text", "BIGINT")}) = count(*) THEN 'bigint'
            WHEN count({_try_cast_double("text")}) = count(text) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) - count(text) AS missing_values
FROM cells WHERE is_train OR column_name <> 'survived' GROUP BY file_name, column_name
"""
