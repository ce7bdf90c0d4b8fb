"""DuckDB reference queries for ``imputation``."""

from tabvote.plans.passengers_sql import (
    IMPUTED_PASSENGERS,
    IMPUTED_FROM_TRAINING,
    PASSENGERS,
)


def _imputed_cells_sql(imputed_query: str) -> str:
    return f"""
    WITH filled AS ({imputed_query})
    SELECT is_train, passenger_id, 'age' AS feature, age AS number_value, NULL::VARCHAR AS text_value,
           CASE WHEN age IS NULL THEN 'unfilled' WHEN group_age IS NULL THEN 'global_median'
                ELSE 'group_median' END AS filled_by
    FROM filled WHERE seen_age IS NULL
    UNION ALL
    SELECT is_train, passenger_id, 'fare', fare, NULL, if(fare IS NULL, 'unfilled', 'group_median')
    FROM filled WHERE seen_fare IS NULL
    UNION ALL
    SELECT is_train, passenger_id, 'embarked', NULL, embarked, if(embarked IS NULL, 'unfilled', 'mode')
    FROM filled WHERE seen_embarked IS NULL
    """


IMPUTED_CELLS = _imputed_cells_sql(IMPUTED_PASSENGERS)

FARES_IMPUTED_BY_TICKET = f"""
SELECT is_train, passenger_id, coalesce(seen_fare, ticket_median, median(seen_fare) OVER ()) AS fare, ticket_median,
       seen_fare IS NULL AS was_missing
FROM (
    SELECT *, CASE WHEN ticket <> '' THEN median(seen_fare) OVER (PARTITION BY ticket) END AS ticket_median
    FROM ({PASSENGERS})
)
"""

LEAKAGE_REPORT = f"""
WITH pairs AS (
    SELECT unnest(['age', 'fare', 'embarked']) AS feature, is_train FROM (VALUES (true), (false)) origins(is_train)
), compared AS (
    SELECT feature, is_train, passenger_id, abs(a.number_value - b.number_value) AS shift,
           coalesce(shift > 1e-9, a.text_value <> b.text_value) AS changed
    FROM ({IMPUTED_CELLS}) a JOIN ({_imputed_cells_sql(IMPUTED_FROM_TRAINING)}) b USING (feature, is_train, passenger_id)
)
SELECT feature, is_train, count(passenger_id) AS missing_cells, count(*) FILTER (changed) AS changed_cells,
       avg(shift) AS mean_shift, max(shift) AS max_shift
FROM pairs LEFT JOIN compared USING (feature, is_train) GROUP BY ALL
"""
