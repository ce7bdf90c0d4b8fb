"""DuckDB SQL queries that reproduce the final results of the streaming jobs in ``monitors``."""

from tabvote.plans.passengers_sql import LABELLED, MESSAGES, impute_sql, log_loss
from tabvote.plans.trial_log_sql import BEST_TRIALS

DAILY_NULL_PROFILE = f"""
WITH flags AS (
    SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_day,
           COLUMNS('^(pclass|sibsp|parch)$') IS NULL,
           coalesce(COLUMNS('^(full_name|sex|ticket|cabin|embarked)$'), '') = '',
           seen_age IS NULL AS age,
           seen_fare IS NULL AS fare
    FROM ({MESSAGES})
)
SELECT sent_day, name AS column_name, count(*) AS messages, count(*) FILTER (value) AS missing
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE sent_day)) GROUP BY ALL
"""

_GROUP_PLACEHOLDER_ROWS = f"""
SELECT pclass, title, count(*) AS group_rows, NULL::DOUBLE AS age, NULL::DOUBLE AS fare, NULL::VARCHAR AS embarked,
       NULL::DOUBLE AS seen_age, NULL::DOUBLE AS seen_fare, NULL::VARCHAR AS seen_embarked
FROM ({LABELLED}) GROUP BY pclass, title
"""

FILL_VALUES = f"""
SELECT pclass, title, group_rows, age AS fill_age, fare AS fill_fare, embarked AS fill_embarked
FROM ({impute_sql(_GROUP_PLACEHOLDER_ROWS, LABELLED)})
"""

DAILY_METRICS = f"""
SELECT run_id, model_family, make_timestamp(epoch_us(scored_at))::DATE AS scored_day, count(*) AS scored_rows,
       avg(((logit > 0)::INTEGER = survived)::INTEGER) AS accuracy, avg({log_loss("survived", "logit")}) AS log_loss
FROM (SELECT DISTINCT * FROM model_scores) JOIN passengers_train USING (passenger_id)
WHERE NOT isnan(logit) GROUP BY ALL
"""

SEARCH_PROGRESS = f"""
WITH counts AS (
    SELECT sweep_id, model_family, count(*) AS trials,
           count(*) FILTER (trial_state = 'complete') AS complete_trials,
           count(*) FILTER (trial_state = 'pruned') AS pruned_trials,
           count(*) FILTER (trial_state = 'failed') AS failed_trials
    FROM (SELECT DISTINCT * FROM trial_log) GROUP BY ALL
)
SELECT counts.*, trial_no AS best_trial_no, score AS best_score, params AS best_params
FROM counts LEFT JOIN ({BEST_TRIALS}) USING (sweep_id, model_family)
"""
