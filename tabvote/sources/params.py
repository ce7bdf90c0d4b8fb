"""Read and write parameter documents: JSON objects that map each model family to a flat object of parameters."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    from_json,
    inline,
    lit,
    schema_of_variant,
    split,
    translate,
    when,
)

from tabvote.sources import files
from tabvote.sources.small import collect_bounded
from tabvote.sources.tables import PARAM_FILE
from tabvote.spec import BOOSTED_TREES, FAMILIES

# Alternative model family names accepted in parameter files.
FAMILY_ALIASES = {"lightgbm": BOOSTED_TREES}

DOCUMENTS_PER_FILE = 20_000
DOCUMENT_SCHEMA = ", ".join(
    ["sweep_id bigint", *(f"{family} map<string, variant>" for family in FAMILIES)]
)
# Valid JSON never has just a line break between a closing and an opening brace, so that marks a document boundary.
_DOCUMENT_SEPARATOR_PATTERN = r"(?<=\})[ \t\r]*+\n\s*+(?=\{)"


def read_params(
    spark: SparkSession, path: str, families: Sequence[str] = FAMILIES
) -> dict[str, dict]:
    """Read the parameters for ``families`` from a JSON file or a single-row Parquet table holding the JSON text."""
    files.require_path(spark, path, "parameter file")
    if str(path).rstrip("/").endswith(".parquet"):
        rows = collect_bounded(
            PARAM_FILE.read(spark, path), 1, f"parameter file in {path}"
        )
        text = rows[0].json_text if rows else "{}"
    else:
        text = files.read_bytes(spark, path)
    document = {
        FAMILY_ALIASES.get(key, key): values for key, values in json.loads(text).items()
    }
    if missing_families := [
        family for family in families if not isinstance(document.get(family), dict)
    ]:
        raise ValueError(f"{path} has no parameters for {', '.join(missing_families)}")
    return {family: document[family] for family in families}


def write_params(spark: SparkSession, path: str, params: Mapping[str, Mapping]) -> None:
    """Write ``params`` as indented JSON, overwriting any existing file."""
    files.write_bytes(spark, path, json.dumps(params, indent=4).encode() + b"\n")


def write_sweep_documents(best_trials: DataFrame, output: str) -> str:
    """Write one document per sweep from (sweep_id, model_family, params) rows and return the output directory.

    Documents are written as JSON Lines and include their ``sweep_id``, since a file per sweep would create too many
    small files. The parameter text is embedded verbatim to preserve numeric values and types.
    """
    members = [
        concat(
            lit(f'"{family}": '),
            F.max(when(col("model_family") == family, col("params"))),
        )
        for family in FAMILIES
    ]
    document = format_string(
        '{"sweep_id": %d, %s}', "sweep_id", concat_ws(", ", *members)
    )
    documents = (
        best_trials.groupBy("sweep_id")
        .agg(translate(document, "\r\n", "  ").alias("value"))
        .select("value")
    )
    path = files.join(output, "best_params_by_sweep")
    documents.write.mode("overwrite").option(
        "maxRecordsPerFile", DOCUMENTS_PER_FILE
    ).text(path)
    return path


def read_sweep_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read documents into one row per parameter: (sweep_id, model_family, param_name, number_value, text_value).

    Documents may be single-line or indented. Plain parameter files are also supported and get a null ``sweep_id``.
    """
    raw_df = spark.read.text(
        files.require_path(spark, path, "parameter file"), wholetext=True
    )
    value = col("value")
    is_string = schema_of_variant(value) == "STRING"
    return (
        raw_df.select(explode(split(value, _DOCUMENT_SEPARATOR_PATTERN)).alias("value"))
        .select(inline(array(from_json(value, DOCUMENT_SCHEMA, {"mode": "FAILFAST"}))))
        .unpivot("sweep_id", list(FAMILIES), "model_family", "params")
        .select(
            "sweep_id", "model_family", explode("params").alias("param_name", "value")
        )
        .select(
            "sweep_id",
            "model_family",
            "param_name",
            when(~is_string, value.cast("double")).alias("number_value"),
            when(is_string, value.cast("string")).alias("text_value"),
        )
    )
