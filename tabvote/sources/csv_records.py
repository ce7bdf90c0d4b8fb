"""Assemble CSV lines into records when quoted fields contain line breaks.

Spark's multiline CSV reader needs each file to be read by a single task. This module keeps files splittable. Each line
sets, preserves or toggles the quote state (inside or outside quotes), so each short run of consecutive lines can
compute its state transition without knowing its initial state. After the first line that sets the state, a run can
also assemble its records locally. Only the lines at run boundaries depend on a second pass, which resolves each run's
initial state from one summary row per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    isnotnull,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
)

from tabvote.sources import files

# Possessive quantifiers keep matching linear in time and avoid stack growth on lines of any length.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT_PATTERN}\z'
)

# Without a limit, an unclosed quote would turn the rest of the file into one record.
MAX_RECORD_BYTES = 16 << 20

_RUN_KEY = ("split_start", "run_no")
LINES_PER_RUN = 4_096
# Target sort size per task, regardless of file size. The row overhead covers each line's file name and quote state.
BYTES_PER_TASK = 64 << 20
ROW_OVERHEAD_BYTES = 256
# Merging within runs sorts by run, by record and by output partition, so those tasks get fewer lines each.
SORTS_WITHIN_RUNS = 3
# Only lines with a quote can set the state. Below this share, most lines may be boundary lines and get merged twice.
MIN_QUOTED_SHARE = 0.5


def get_file_key_columns(lines: DataFrame) -> list[str]:
    """Return the columns that identify a file: its name and any extra columns added by the caller."""
    return [
        name
        for name in lines.columns
        if name not in ("split_start", "line_text", "_position", "_is_torn")
    ]


def assemble_records(lines: DataFrame, multi_line: bool) -> DataFrame:
    """Return one row per record, with its ``_position`` in the file and any trailing carriage return removed.

    If ``multi_line`` is false, every line is a record. Multiline records over ``MAX_RECORD_BYTES`` are split into
    chunks flagged with ``_is_torn``. The position may be null for a record that cannot be its file's first non-empty one.
    """
    if (
        multi_line
        and not lines.where(col("line_text").rlike(_ENDS_IN_QUOTES_PATTERN)).isEmpty()
    ):
        return _strip_trailing_cr(
            _merge_multiline_records(lines, get_file_key_columns(lines))
        )
    position = struct(
        col("split_start").alias("start"), monotonically_increasing_id().alias("step")
    )
    records = lines.withColumns({"_position": position, "_is_torn": lit(False)}).drop(
        "split_start"
    )
    # Positions depend on how splits are packed into tasks, so materialize them before comparing them across jobs.
    return files.materialize(_strip_trailing_cr(records), "csv-records")


def _merge_multiline_records(lines: DataFrame, file_keys: list[str]) -> DataFrame:
    has_quote = col("line_text").contains('"').cast("int")
    n_bytes, quoted_share = lines.agg(
        F.sum(_line_bytes() + ROW_OVERHEAD_BYTES), avg(has_quote)
    ).first()
    n_partitions = max(
        int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        n_bytes // BYTES_PER_TASK + 1,
    )
    lines = lines.withColumn("step", monotonically_increasing_id())
    run_keys = [*file_keys, *_RUN_KEY]
    lines = lines.withColumn("run_no", floor(col("step") / LINES_PER_RUN))
    if quoted_share < MIN_QUOTED_SHARE:
        # Materialize the lines so that their run assignment is stable across later scans.
        materialized = files.materialize(_with_line_metadata(lines), "csv-runs")
        return _merge_across_runs(
            _with_record_offsets(
                materialized.repartition(n_partitions, *run_keys), run_keys
            ),
            file_keys,
            n_partitions,
        )
    with_offsets = _with_record_offsets(
        _with_line_metadata(
            lines.repartition(SORTS_WITHIN_RUNS * n_partitions, *run_keys)
        ),
        run_keys,
    )
    interior_records, boundary_lines = _merge_within_runs(with_offsets, file_keys)
    return _merge_across_runs(boundary_lines, file_keys, n_partitions).unionByName(
        interior_records, allowMissingColumns=True
    )


def _with_line_metadata(lines: DataFrame) -> DataFrame:
    """Add ``bytes`` and ``ends``: the line's end state (1 inside quotes, 0 outside), indexed by its start state."""
    text = col("line_text")
    end_states = array(
        *(
            line.rlike(_ENDS_IN_QUOTES_PATTERN).cast("int")
            for line in (text, concat(lit('"'), text))
        )
    )
    end_states = when(text.contains('"'), end_states).otherwise(lit([0, 1]))
    return lines.withColumns({"bytes": _line_bytes(), "ends": end_states})


def _with_record_offsets(lines: DataFrame, run: list[str]) -> DataFrame:
    """Add each line's byte ``offset`` within its run and ``records``, the start offset of its record.

    The record offset is null if the record starts in an earlier run. In the result, both ``records`` and ``ends`` are
    indexed by the run's initial quote state.
    """
    window = _preceding_rows_window(run, "step")
    lines = _with_start_quote_state(
        lines.withColumn("offset", _sum_preceding_bytes(window)), window
    )
    record_starts = [when(col("starts")[state] == 0, col("offset")) for state in (0, 1)]
    record_offsets = array(
        *(coalesce(start, F.max(start).over(window)) for start in record_starts)
    )
    end_states = array(*(col("ends")[col("starts")[state]] for state in (0, 1)))
    last_start = F.max(record_starts[0]).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return lines.withColumns(
        {"records": record_offsets, "ends": end_states, "last_record": last_start}
    )


def _merge_within_runs(
    lines: DataFrame, file_keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the records contained in one run regardless of its initial state, and the remaining boundary lines.

    Both are computed in one pass and written to separate partitions, so later scans read only the boundary lines. A
    file's first non-empty record is always on a boundary, since no preceding line sets the quote state.
    """
    run_keys = [*file_keys, *_RUN_KEY]
    record_offset = col("records")[0]
    is_interior = (record_offset == col("records")[1]) & (
        record_offset < col("last_record")
    )
    boundary_state = when(is_interior, None).otherwise(
        struct("offset", "bytes", "records", "ends")
    )
    merged = _concat_record_lines(
        lines.withColumns({"record": record_offset, "edge": boundary_state}),
        [*run_keys, "edge"],
    ).drop("_position")
    materialized = files.materialize_partitioned(
        merged.withColumn("is_edge", isnotnull("edge")), "csv-runs", "is_edge"
    )
    interior_records = materialized.where(~col("is_edge"))
    boundary_lines = materialized.where("is_edge")
    return interior_records.select(
        *file_keys, "line_text", "_is_torn"
    ), boundary_lines.select(*run_keys, "line_text", "edge.*")


def _merge_across_runs(
    lines: DataFrame, file_keys: list[str], n_partitions: int
) -> DataFrame:
    """Assemble records from lines annotated with record offsets. The input must include the last line of every run."""
    run_keys = [*file_keys, *_RUN_KEY]
    window = _preceding_rows_window(file_keys, *_RUN_KEY)
    runs = lines.groupBy(*run_keys).agg(
        array(*(max_by(col("ends")[state], "offset") for state in (0, 1))).alias(
            "ends"
        ),
        array(*(F.max(col("records")[state]) for state in (0, 1))).alias("last_starts"),
        F.max(col("offset") + col("bytes")).alias("bytes"),
    )
    runs = _with_start_quote_state(
        runs.withColumn("run_offset", _sum_preceding_bytes(window)), window
    )
    runs = runs.withColumn("state", col("starts")[0])
    previous_start = (
        F.max(col("run_offset") + col("last_starts")[col("state")])
        .over(window)
        .alias("carried")
    )
    lines = lines.join(
        runs.select(*run_keys, "run_offset", "state", previous_start).hint(
            "shuffle_hash"
        ),
        run_keys,
    )
    record_offset = coalesce(
        col("run_offset") + col("records")[col("state")], "carried"
    )
    lines = lines.withColumns(
        {"offset": col("run_offset") + col("offset"), "record": record_offset}
    )
    return files.materialize(
        _concat_record_lines(
            lines.repartition(n_partitions, *file_keys, "record"), file_keys
        ),
        "csv-records",
    )


def _concat_record_lines(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Concatenate lines grouped by ``keys`` and ``record``, the ``offset`` of the record's first line."""
    text = col("line_text")
    chunk_index = floor((col("offset") - col("record")) / MAX_RECORD_BYTES).alias(
        "piece"
    )
    record_text = array_join(
        sort_array(collect_list(struct("offset", text)))["line_text"], "\n"
    )
    records = lines.groupBy(*keys, "record", chunk_index).agg(
        record_text.alias("line_text")
    )
    is_partial = (col("piece") > 0) | (_line_bytes() >= MAX_RECORD_BYTES) & text.rlike(
        _ENDS_IN_QUOTES_PATTERN
    )
    position = struct(col("record").alias("start"), col("piece").alias("step"))
    return records.select(
        *keys, text, position.alias("_position"), is_partial.alias("_is_torn")
    )


def _strip_trailing_cr(records: DataFrame) -> DataFrame:
    text = col("line_text")
    trimmed = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return records.withColumn("line_text", trimmed)


def _line_bytes() -> Column:
    return octet_length("line_text") + 1


def _preceding_rows_window(keys: list[str], *order: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _sum_preceding_bytes(window: WindowSpec) -> Column:
    return coalesce(F.sum("bytes").over(window), lit(0))


def _with_start_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``starts``: each row's start state (1 inside quotes, 0 outside), indexed by the window's initial state.

    Expects ``ends`` to hold each row's end state, indexed by that row's own start state.
    """
    from_outside = col("ends")[0]
    from_inside = col("ends")[1]
    df = df.withColumn("flips", count(when(from_outside > from_inside, 1)).over(window))
    last_set = last(
        when(from_outside == from_inside, from_outside - col("flips")), ignorenulls=True
    )
    df = df.withColumn("last_set", last_set.over(window))
    states = (
        pmod(coalesce("last_set", lit(state)) + col("flips"), lit(2)).cast("int")
        for state in (0, 1)
    )
    return df.withColumn("starts", array(*states))
