"""DuckDB reference queries for the ``trial_log`` results that can be reproduced exactly."""

BEST_TRIALS = """
SELECT sweep_id, model_family, trial_id, trial_no, score, params
FROM trial_log WHERE trial_state = 'complete' AND NOT isnan(score)
QUALIFY row_number() OVER (PARTITION BY sweep_id, model_family ORDER BY score DESC, trial_no, trial_id) = 1
"""

BEST_PARAMETERS = f"""
SELECT sweep_id, model_family, param_name,
       CASE WHEN json_type(params -> param_name) <> 'VARCHAR' THEN (params ->> param_name)::DOUBLE END AS number_value,
       CASE WHEN json_type(params -> param_name) = 'VARCHAR' THEN params ->> param_name END AS text_value
FROM (SELECT *, unnest(json_keys(params)) AS param_name FROM ({BEST_TRIALS}))
"""
