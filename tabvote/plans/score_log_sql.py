"""DuckDB reference queries for ``score_log``."""

_LATEST_LABELS = """
SELECT run_id, model_family AS model, passenger_id, (logit > 0)::INTEGER AS survived
FROM model_scores WHERE NOT isnan(logit)
QUALIFY row_number() OVER (PARTITION BY run_id, model_family, passenger_id ORDER BY scored_at DESC, score_id DESC) = 1
"""

SCORE_LABELS = """
SELECT score_id, 1 / (1 + exp(-z)) AS probability, (z > 0)::INTEGER AS predicted
FROM (SELECT DISTINCT score_id, CASE WHEN NOT isnan(logit) THEN logit END AS z FROM model_scores)
"""

PIVOTED_LABELS = f"""
WITH labels AS ({_LATEST_LABELS})
SELECT run_id, passenger_id, ft.survived AS ft_label, gbt.survived AS gbt_label, logreg.survived AS logreg_label
FROM labels ft JOIN labels gbt USING (run_id, passenger_id) JOIN labels logreg USING (run_id, passenger_id)
WHERE ft.model = 'ft_transformer' AND gbt.model = 'boosted_trees' AND logreg.model = 'logistic_regression'
"""

VOTES = f"""
SELECT run_id, passenger_id, count(*)::INTEGER AS voters, sum(survived)::INTEGER AS votes_for,
       (avg(survived) > 0.5)::INTEGER AS survived
FROM ({_LATEST_LABELS}) GROUP BY ALL
"""

SUBMITTED_LABELS = f"({_LATEST_LABELS}) UNION ALL SELECT run_id, 'ensemble', passenger_id, survived FROM ({VOTES})"

LEADERBOARD = f"""
SELECT run_id, model, count(*) AS scored_rows, count(*) FILTER (labels.survived = truth.survived) AS correct,
       correct / scored_rows AS accuracy, rank() OVER (PARTITION BY run_id ORDER BY accuracy DESC)::INTEGER AS place
FROM ({SUBMITTED_LABELS}) labels JOIN passengers_train truth USING (passenger_id) GROUP BY run_id, model
"""
