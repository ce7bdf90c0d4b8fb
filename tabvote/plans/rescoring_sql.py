"""DuckDB reference queries for ``rescoring``."""

from tabvote.plans.passengers_sql import (
    COMPLETE_MESSAGES,
    FEATURE_COLUMNS,
    IMPUTED_FROM_TRAINING,
)
from tabvote.plans.scoring_sql import linear_logits_sql

_CURRENT_FEATURES = f"""
FROM (
    SELECT passenger_id, {FEATURE_COLUMNS} FROM ({IMPUTED_FROM_TRAINING}) WHERE NOT is_train
    UNION ALL BY NAME
    {COMPLETE_MESSAGES}
)
QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1
"""

MERGED_PREDICTIONS = f"""
SELECT *, (logit > 0)::INTEGER AS survived FROM ({linear_logits_sql(_CURRENT_FEATURES, "passenger_id, message_id")})
"""
