"""DuckDB subqueries for the passenger feature pipeline, shared by the other SQL modules."""

FEATURE_COLUMNS = "age, fare, family_size, is_alone, pclass, sex, embarked, title, deck"

RAW_PASSENGERS = """
SELECT true AS is_train, * FROM passengers_train
UNION ALL BY NAME
SELECT false AS is_train, * FROM passengers_score
"""


def derive_features_sql(source_query: str) -> str:
    """Return SQL that adds the derived features, plus age, fare and port with missing values normalised to null."""
    return f"""
    SELECT *,
           nullif(regexp_extract(full_name, ' ([A-Za-z]+)[.]', 1), '') AS raw_title,
           CASE WHEN raw_title IN ('Mr', 'Miss', 'Mrs', 'Master') THEN raw_title ELSE 'Other' END AS title,
           sibsp + parch + 1 AS family_size,
           CASE WHEN family_size = 1 THEN 1 ELSE 0 END AS is_alone,
           CASE WHEN cabin <> '' THEN left(cabin, 1) ELSE 'U' END AS deck,
           CASE WHEN NOT isnan(age) THEN age END AS seen_age,
           CASE WHEN NOT isnan(fare) THEN fare END AS seen_fare,
           nullif(embarked, '') AS seen_embarked
    FROM ({source_query})
    """


PASSENGERS = derive_features_sql(RAW_PASSENGERS)
LABELLED = derive_features_sql("FROM passengers_train")
MESSAGES = derive_features_sql("SELECT DISTINCT * FROM passenger_feed")


def impute_sql(source_query: str, fit_query: str) -> str:
    """Return SQL that imputes ``source_query`` with statistics from ``fit_query``. Both need the derived features."""
    return f"""
    WITH basis AS ({fit_query}),
         ages AS (SELECT pclass, title, median(seen_age) AS group_age FROM basis GROUP BY ALL),
         fares AS (SELECT pclass, median(seen_fare) AS class_fare FROM basis GROUP BY ALL),
         port AS (
             SELECT seen_embarked FROM basis WHERE seen_embarked IS NOT NULL
             GROUP BY ALL ORDER BY count(*) DESC, seen_embarked LIMIT 1
         )
    SELECT * REPLACE (
               coalesce(seen_age, group_age, (SELECT median(seen_age) FROM basis)) AS age,
               coalesce(seen_fare, class_fare) AS fare,
               coalesce(seen_embarked, (FROM port)) AS embarked
           )
    FROM ({source_query}) LEFT JOIN ages USING (pclass, title) LEFT JOIN fares USING (pclass)
    """


IMPUTED_PASSENGERS = impute_sql(PASSENGERS, PASSENGERS)
IMPUTED_FROM_TRAINING = impute_sql(PASSENGERS, LABELLED)
IMPUTED_MESSAGES = impute_sql(MESSAGES, LABELLED)

COMPLETE_MESSAGES = f"""
FROM (SELECT message_id, passenger_id, sent_at, {FEATURE_COLUMNS} FROM ({IMPUTED_MESSAGES}))
WHERE COLUMNS(*) IS NOT NULL
"""


def log_loss(label: str, logit: str) -> str:
    return f"(CASE WHEN {logit} > 40 THEN {logit} ELSE ln(1 + exp({logit})) END - {label} * {logit})"
