"""DuckDB reference queries for ``preparation``."""

from tabvote.plans.ingest_sql import ACCEPTED_ROWS
from tabvote.plans.passengers_sql import (
    FEATURE_COLUMNS,
    IMPUTED_PASSENGERS,
    IMPUTED_FROM_TRAINING,
    IMPUTED_MESSAGES,
    MESSAGES,
    derive_features_sql,
    impute_sql,
)

_COLUMNS = f"is_train, passenger_id, survived, {FEATURE_COLUMNS}"

FEATURES = f"SELECT {_COLUMNS} FROM ({IMPUTED_PASSENGERS})"

LEAK_FREE_FEATURES = f"SELECT {_COLUMNS} FROM ({IMPUTED_FROM_TRAINING})"

CSV_FEATURES = f"""
WITH accepted AS ({derive_features_sql(ACCEPTED_ROWS)})
SELECT {_COLUMNS} FROM ({impute_sql("FROM accepted", "FROM accepted")})
"""

FEATURE_PREVIEW = f"""
SELECT passenger_id, {FEATURE_COLUMNS},
       (SELECT count(*) FROM passengers_train) AS train_rows,
       (SELECT count(*) FROM passengers_score) AS score_rows,
       9 AS feature_count
FROM ({IMPUTED_PASSENGERS}) WHERE is_train ORDER BY passenger_id LIMIT 5
"""

DERIVED_MESSAGES = f"SELECT message_id, passenger_id, raw_title, title, family_size, is_alone, deck FROM ({MESSAGES})"

FEED_COMPLETENESS = f"""
WITH counts AS (
    SELECT count(*) AS checked_rows, count(*) - count(COLUMNS(*))
    FROM (SELECT {FEATURE_COLUMNS} FROM ({IMPUTED_MESSAGES}))
)
SELECT feature, checked_rows, missing_rows, max(missing_rows) OVER () = 0 AS batch_passes
FROM counts UNPIVOT (missing_rows FOR feature IN ({FEATURE_COLUMNS}))
"""
