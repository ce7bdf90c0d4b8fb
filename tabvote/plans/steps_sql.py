"""DuckDB reference queries for ``steps``."""

from tabvote.plans.passengers_sql import (
    FEATURE_COLUMNS,
    IMPUTED_PASSENGERS,
    PASSENGERS,
    log_loss,
)
from tabvote.plans.scoring_sql import linear_logits_sql

RAW_TITLES = f"SELECT is_train, passenger_id, raw_title FROM ({PASSENGERS})"
TITLES = f"SELECT is_train, passenger_id, title FROM ({PASSENGERS})"
FAMILY_SIZES = f"SELECT is_train, passenger_id, family_size FROM ({PASSENGERS})"
TRAVELLING_ALONE = f"SELECT is_train, passenger_id, is_alone FROM ({PASSENGERS})"
DECKS = f"SELECT is_train, passenger_id, deck FROM ({PASSENGERS})"
FEATURES_BEFORE_IMPUTATION = (
    f"SELECT is_train, passenger_id, survived, {FEATURE_COLUMNS} FROM ({PASSENGERS})"
)

IMPUTED_PORTS = f"SELECT is_train, passenger_id, embarked FROM ({IMPUTED_PASSENGERS})"
IMPUTED_AGES = f"SELECT is_train, passenger_id, age FROM ({IMPUTED_PASSENGERS})"
IMPUTED_FARES = f"SELECT is_train, passenger_id, fare FROM ({IMPUTED_PASSENGERS})"
SCORING_FEATURES = f"SELECT passenger_id, {FEATURE_COLUMNS} FROM ({IMPUTED_PASSENGERS}) WHERE NOT is_train"

FIRST_PASSENGERS = "FROM passengers_train ORDER BY passenger_id LIMIT 5"

_SCORED = linear_logits_sql(
    f"FROM ({IMPUTED_PASSENGERS}) WHERE is_train", "passenger_id, survived, pclass, sex"
)

SEGMENT_ACCURACY = f"""
SELECT pclass, sex, count(*) AS scored_rows, count(*) FILTER ((logit > 0)::INTEGER = survived) AS correct,
       correct / scored_rows AS accuracy
FROM ({_SCORED}) GROUP BY pclass, sex
"""

SEGMENT_LOG_LOSS = f"""
SELECT pclass, sex, count(*) AS scored_rows, avg({log_loss("survived", "logit")}) AS log_loss
FROM ({_SCORED}) GROUP BY pclass, sex
"""
