"""Parse CSV files against a declared schema and record an outcome for every line.

Files are read as text and split into fields with a regular expression. Spark's CSV reader would need less code, but it
skips blank lines, trims numbers, supports only one null token and doesn't report why a line is malformed.

The input is either CSV files, whose columns are matched by name against each file's header, or a table of lines that
are numbered by ``line_no`` and have their columns in the declared order.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    struct,
    transform,
    when,
)

from tabvote.operators.lookup import lookup_join
from tabvote.sources import files
from tabvote.sources.csv_records import (
    QUOTED_TEXT_PATTERN,
    get_file_key_columns,
    assemble_records,
)
from tabvote.sources.tables import BYTES_PER_BATCH

# Field values parsed as null, whether quoted or not. These match the pandas defaults.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possible parse outcomes for a line.
HEADER = "header"
EMPTY = "empty"
ACCEPTED = "accepted"
WRONG_FIELD_COUNT = "wrong_field_count"
BAD_VALUE = "bad_value"
WRONG_HEADER = "wrong_header"

MAX_BROADCAST_HEADERS = 100_000

_FIELD_PATTERN = rf',((?:"{QUOTED_TEXT_PATTERN})?+[^,]*+)'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_WIDENING_TYPES = ("bigint", "double", "string")


@dataclass(frozen=True)
class Field:
    """A CSV column of type int, bigint, double or string.

    ``only_if`` names a boolean input column; the field is absent from lines where that column is false.
    """

    header: str
    name: str
    data_type: str = "string"
    required: bool = False
    allowed: tuple = ()
    only_if: str | None = None


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as (file_name, split_start, line_text). Large files are split across tasks."""
    return _with_file_metadata(
        spark.read.text(files.require_path(spark, path, "CSV input"), lineSep="\n")
    )


def stream_lines(
    spark: SparkSession, path: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream lines from existing and new files, with the same schema as ``read_lines``."""
    reader = spark.readStream.option("maxBytesPerTrigger", bytes_per_batch)
    return _with_file_metadata(
        reader.text(
            files.stream_path(spark, files.require_path(spark, path, "CSV input")),
            lineSep="\n",
        )
    )


def _with_file_metadata(text: DataFrame) -> DataFrame:
    metadata_exprs = (
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
    )
    return text.selectExpr(*metadata_exprs, "value AS line_text")


def match_headers(
    lines: DataFrame,
    fields: Sequence[Field],
    multi_line: bool = True,
    strict: bool = True,
) -> DataFrame:
    """Assemble records from complete files and add the ``_layout`` parsed from each file's header.

    Columns may appear in any order, and unknown columns are ignored. A header missing an expected column raises if
    ``strict`` is set; otherwise the file's lines are marked for rejection. Numbered lines are returned unchanged.
    """
    if "line_no" in lines.columns:
        return lines
    records = assemble_records(lines, multi_line)
    file_keys = get_file_key_columns(lines)
    non_empty = records.where(isnotnull("_position") & (col("line_text") != ""))
    start = col("_position.start")
    file_starts = files.materialize(
        non_empty.groupBy(*file_keys).agg(F.min(start).alias("_first_start")),
        "csv-starts",
    )
    n_files = file_starts.count()

    def join_by_file(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        if n_files <= MAX_BROADCAST_HEADERS:
            return df.join(broadcast(lookup_df), file_keys, "left")
        return lookup_join(df, lookup_df, file_keys)

    # min() over structs uses a sort-based aggregate, so filter to the records at the start of each file first.
    header_candidates = join_by_file(non_empty, file_starts).where(
        start <= col("_first_start")
    )
    first_records = header_candidates.groupBy(*file_keys).agg(
        F.min(struct("_position", "line_text"))
    )
    headers = first_records.toDF(*file_keys, "first").withColumn(
        "names", _split_and_unquote("first.line_text")
    )
    ordinals = [
        array_position("names", field.header).cast("int") - 1 for field in fields
    ]
    missing = [
        when(~_check_if_applicable(field, ordinal >= 0), field.header)
        for field, ordinal in zip(fields, ordinals)
    ]
    layout = struct(
        col("first._position").alias("header_position"),
        size("names").alias("width"),
        array(*ordinals).alias("places"),
        concat_ws(", ", *missing).alias("lacking"),
    )
    layouts = files.materialize(
        headers.select(*file_keys, layout.alias("_layout")), "csv-headers"
    )
    error_message = concat(
        "file_name",
        lit(" does not have the expected header: it lacks "),
        "_layout.lacking",
    )
    if strict and (
        error := layouts.agg(
            F.min(when(col("_layout.lacking") != "", error_message))
        ).first()[0]
    ):
        raise ValueError(error)
    return join_by_file(records, layouts)


def parse_lines(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add typed field columns and a parse ``outcome`` to numbered lines or the output of ``match_headers``."""
    raw_df = _with_raw_fields(lines, fields)
    outcome = (
        when(
            col("_layout.lacking") != "" if "_layout" in lines.columns else lit(False),
            WRONG_HEADER,
        )
        .when(_is_header(lines), HEADER)
        .when(col("line_text") == "", EMPTY)
        .when(~col("_well_formed"), WRONG_FIELD_COUNT)
        .when(reduce(and_, map(_is_valid, fields)), ACCEPTED)
        .otherwise(BAD_VALUE)
    )
    typed_df = raw_df.withColumns(
        {field.name: _try_cast(_text(field), field.data_type) for field in fields}
    )
    passthrough_columns = [
        name
        for name in lines.columns
        if name not in ("_layout", "_position", "_is_torn")
    ]
    return typed_df.select(
        *passthrough_columns,
        *(field.name for field in fields),
        outcome.alias("outcome"),
    )


def filter_accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(col("outcome") == ACCEPTED)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their file name, text and rejection reason."""
    location_columns = [
        name for name in ("file_name", "line_no") if name in parsed.columns
    ]
    rejected = parsed.where(
        col("outcome").isin(WRONG_FIELD_COUNT, BAD_VALUE, WRONG_HEADER)
    )
    return rejected.select(
        *location_columns, "line_text", col("outcome").alias("reason")
    )


def build_load_report(parsed: DataFrame) -> DataFrame:
    """Count each file's non-header lines by outcome."""
    outcome = col("outcome")
    return parsed.groupBy("file_name").agg(
        count_if(outcome != HEADER).alias("data_lines"),
        count_if(outcome == EMPTY).alias("empty_lines"),
        *(
            count_if(outcome == name).alias(name)
            for name in (WRONG_FIELD_COUNT, BAD_VALUE, ACCEPTED)
        ),
    )


def infer_types(
    lines: DataFrame, fields: Sequence[Field], by: Sequence[str] = ()
) -> DataFrame:
    """Infer column types from all data lines with the expected field count.

    Returns (by, column_name, inferred_type, missing_values). As in pandas, a null widens an integer column to double.
    """

    def build_field_struct(field: Field) -> Column:
        is_present = col(field.only_if) if field.only_if else lit(True)
        return struct(
            when(is_present, field.name).alias("column_name"),
            _text(field).alias("text"),
        )

    text = col("text")
    type_rank = (
        when(_try_cast(text, "bigint").isNotNull(), 0)
        .when(text.isNull() | _try_cast(text, "double").isNotNull(), 1)
        .otherwise(2)
    )
    return (
        _with_raw_fields(lines, fields)
        .where(col("_well_formed") & ~_is_header(lines))
        .select(*by, inline(array(*map(build_field_struct, fields))))
        .where(col("column_name").isNotNull())
        .groupBy(*by, "column_name")
        .agg(
            get(lit(list(_WIDENING_TYPES)), F.max(type_rank)).alias("inferred_type"),
            count_if(text.isNull()).alias("missing_values"),
        )
    )


def csv_scan(
    spark: SparkSession,
    path: str,
    fields: Sequence[Field] | None = None,
    output: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with headers and return the accepted rows. Infers the schema if ``fields`` is omitted."""
    lines = read_lines(spark, path)
    if fields is None:
        string_fields = [
            Field(name, name)
            for name in spark.read.csv(path, header=True, escape='"').columns
        ]
        inferred = infer_types(
            match_headers(lines, string_fields, multi_line), string_fields
        )
        types = {row.column_name: row.inferred_type for row in inferred.collect()}
        fields = [
            Field(field.name, field.name, types.get(field.name, "string"))
            for field in string_fields
        ]
    return load_lines(lines, fields, output, multi_line).select(
        *(field.name for field in fields)
    )


def load_lines(
    lines: DataFrame,
    fields: Sequence[Field],
    output: str | None,
    multi_line: bool = True,
) -> DataFrame:
    """Parse the lines once, quarantine rejected lines under ``output`` and return the accepted lines.

    Without ``output``, rejected lines are written to the checkpoint directory and a warning reports the path. Raises
    if a header is missing a column, since that usually means the wrong file was supplied.
    """
    text_if_rejected = when(col("outcome") != ACCEPTED, col("line_text"))
    parsed = parse_lines(match_headers(lines, fields, multi_line), fields)
    parsed = files.materialize(
        parsed.withColumn("line_text", text_if_rejected), "csv-lines"
    )
    if output is None and (n_rejected := rejected_lines(parsed).count()):
        output = files.scratch_path(lines.sparkSession, "quarantine")
        warnings.warn(
            f"{n_rejected} CSV lines were rejected; see {output}", stacklevel=2
        )
    if output:
        files.overwrite_table(rejected_lines(parsed), output, "rejected_lines")
    return filter_accepted_lines(parsed)


def _is_header(lines: DataFrame) -> Column:
    if "line_no" in lines.columns:
        return col("line_no") == 1
    return col("_position").eqNullSafe(col("_layout.header_position"))


def _split_and_unquote(line_column: str) -> Column:
    def unquote(raw: Column) -> Column:
        unescaped = replace(
            regexp_extract(raw, rf'"({QUOTED_TEXT_PATTERN})', 1), lit('""'), lit('"')
        )
        return when(raw.startswith('"'), unescaped).otherwise(raw)

    # transform() keeps the generated code small enough for the JVM to compile; one expression per field does not.
    return transform(
        regexp_extract_all(concat(lit(","), line_column), lit(_FIELD_PATTERN)), unquote
    )


def _with_raw_fields(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add ``_well_formed`` and an unquoted text column per field, converting null tokens to null."""
    cleaned = transform(
        _split_and_unquote("line_text"),
        lambda text: when(~text.isin(*NULL_TOKENS), text),
    )
    # explode() stops the optimiser from inlining the parsing expression into every downstream filter.
    tokenized = lines.withColumn("_texts", explode(array(cleaned)))
    if "_layout" in lines.columns:
        ordinals = [col("_layout.places")[index] for index in range(len(fields))]
        is_well_formed = (size("_texts") == col("_layout.width")) & ~col("_is_torn")
    else:
        *ordinals, n_fields = accumulate(
            (col(f.only_if).cast("int") if f.only_if else 1 for f in fields), initial=0
        )
        is_well_formed = size("_texts") == n_fields
    raw_columns = {}
    for field, ordinal in zip(fields, ordinals):
        text = get("_texts", ordinal)
        raw_columns[_raw_column_name(field)] = (
            when(col(field.only_if), text) if field.only_if else text
        )
    return tokenized.withColumns(raw_columns | {"_well_formed": is_well_formed})


def _raw_column_name(field: Field) -> str:
    return f"_{field.name}_text"


def _text(field: Field) -> Column:
    return col(_raw_column_name(field))


def _try_cast(text: Column, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it is invalid. Whitespace is not trimmed."""
    if data_type == "string":
        return text
    value = text.try_cast(data_type)
    if data_type == "double":
        return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)
    return when(text.rlike(_INTEGER_PATTERN), value)


def _is_valid(field: Field) -> Column:
    value = col(field.name)
    has_valid_value = value.isin(*field.allowed) if field.allowed else value.isNotNull()
    return _check_if_applicable(
        field,
        has_valid_value if field.required else has_valid_value | _text(field).isNull(),
    )


def _check_if_applicable(field: Field, condition: Column) -> Column:
    return ~col(field.only_if) | condition if field.only_if else condition
