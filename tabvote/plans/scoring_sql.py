"""DuckDB reference queries for ``scoring``, excluding results that depend on the transformer's encoder."""

from tabvote.plans.passengers_sql import IMPUTED_PASSENGERS, log_loss

_UNLABELLED = f"FROM ({IMPUTED_PASSENGERS}) WHERE NOT is_train"
_LABELLED = f"FROM ({IMPUTED_PASSENGERS}) WHERE is_train"

# Look up a row's feature value by the feature name in {0}.
_NUMERIC_VALUE = """CASE {0} WHEN 'age' THEN age WHEN 'fare' THEN fare WHEN 'family_size' THEN family_size
             WHEN 'is_alone' THEN is_alone END"""
_CATEGORICAL_VALUE = """CASE {0} WHEN 'pclass' THEN pclass::VARCHAR WHEN 'sex' THEN sex WHEN 'embarked' THEN embarked
               WHEN 'title' THEN title WHEN 'deck' THEN deck END"""


def _encoded_inputs_sql(source_sql: str) -> str:
    """Build a query for the scaled value or 1-based category index, with one row per passenger and feature."""
    return f"""
    SELECT *, ({_NUMERIC_VALUE.format("feature")} - center) / spread AS scaled,
           list_position(categories, {_CATEGORICAL_VALUE.format("feature")}) AS position
    FROM (SELECT *, unnest(range(9)) AS slot FROM ({source_sql}))
    JOIN (
        SELECT *, greatest(len(categories), 1) AS terms, (sum(terms) OVER (ORDER BY slot) - terms)::BIGINT AS earlier
        FROM saved_inputs
    ) USING (slot)
    """


def _tensor_sql(name: str) -> str:
    return f"(SELECT weights FROM saved_weights WHERE tensor = {name})"


def linear_logits_sql(source_sql: str, keys: str) -> str:
    weights = _tensor_sql("'logreg.weight'")
    bias = _tensor_sql("'logreg.bias'")
    return f"""
    SELECT {keys}, {bias}[1] + sum(coalesce(scaled * {weights}[earlier + 1], {weights}[earlier + position], 0)) AS logit
    FROM ({_encoded_inputs_sql(source_sql)}) GROUP BY {keys}
    """


def _leaf_values_sql(source_sql: str) -> str:
    """Build a query that traverses each tree from the root and returns one leaf value per passenger and tree."""
    return f"""
    WITH RECURSIVE passengers AS MATERIALIZED ({source_sql}),
    nodes AS MATERIALIZED (
        SELECT tree_no, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, max_depth := 2) FROM saved_trees
    ), walk AS (
        SELECT passenger_id, survived, unnest((SELECT list(tree_no) FROM saved_trees)) AS tree_no, 0 AS node
        FROM passengers
        UNION ALL
        SELECT passenger_id, walk.survived, tree_no,
               CASE WHEN {_NUMERIC_VALUE.format("feature")} <= threshold
                         OR list_contains(left_values, {_CATEGORICAL_VALUE.format("feature")})
                    THEN left_node ELSE right_node END
        FROM walk JOIN nodes USING (tree_no, node) JOIN passengers USING (passenger_id)
        WHERE feature IS NOT NULL
    )
    SELECT passenger_id, survived, tree_no, leaf_value FROM walk JOIN nodes USING (tree_no, node) WHERE feature IS NULL
    """


def _predictions_sql(logits_sql: str) -> str:
    return f"""
    SELECT passenger_id, logit, 1 / (1 + exp(-logit)) AS probability, (logit > 0)::INTEGER AS survived FROM ({logits_sql})
    """


LINEAR_PREDICTIONS = _predictions_sql(linear_logits_sql(_UNLABELLED, "passenger_id"))

TREE_PREDICTIONS = _predictions_sql(
    f"SELECT passenger_id, sum(leaf_value) AS logit FROM ({_leaf_values_sql(_UNLABELLED)}) GROUP BY ALL"
)

TOKEN_EMBEDDINGS = f"""
WITH inputs AS ({_encoded_inputs_sql(_UNLABELLED)})
SELECT passenger_id, 0 AS token_no, {_tensor_sql("'cls'")} AS embedding FROM inputs WHERE slot = 0
UNION ALL
SELECT passenger_id, (slot + 1)::INTEGER, [scaled * weight[16 * slot + i] + bias[16 * slot + i] FOR i IN range(1, 17)]
FROM (SELECT *, {_tensor_sql("'num.weight'")} AS weight, {_tensor_sql("'num.bias'")} AS bias FROM inputs)
WHERE len(categories) = 0
UNION ALL
SELECT passenger_id, (slot + 1)::INTEGER, weights[16 * code + 1 : 16 * code + 16]
FROM (SELECT *, coalesce(position - 1, default_code) AS code FROM inputs)
JOIN saved_weights ON tensor = 'cat.' || feature
"""

STAGED_LOSS = f"""
WITH staged AS (
    SELECT tree_no, survived, sum(leaf_value) OVER (PARTITION BY passenger_id ORDER BY tree_no) AS logit
    FROM ({_leaf_values_sql(_LABELLED)})
), curve AS (
    SELECT tree_no, row_number() OVER (ORDER BY tree_no) AS step, avg({log_loss("survived", "logit")}) AS log_loss,
           avg(((logit > 0)::INTEGER = survived)::INTEGER) AS accuracy
    FROM staged GROUP BY tree_no
), tracked AS (
    SELECT *, (min((log_loss, step)) OVER (ORDER BY step))[2] AS best_step FROM curve
), stopped AS (
    SELECT *, coalesce(step <= min(step) FILTER (step - best_step >= 100) OVER (), true) AS reached FROM tracked
)
SELECT tree_no, log_loss, accuracy, reached, step = max(best_step) FILTER (reached) OVER () AS is_best FROM stopped
"""
