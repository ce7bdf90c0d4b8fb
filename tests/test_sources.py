import csv
import io
import json
import random
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tabvote.operators.frames import latest_per_key
from tabvote.sources import csv_files, csv_records, files, keyed, submissions
from tabvote.sources.csv_files import Field, csv_scan
from tabvote.sources.incremental import IncrementalTable
from tabvote.sources.params import (
    read_params,
    read_sweep_documents,
    write_params,
    write_sweep_documents,
)
from tabvote.sources.small import TooLargeError
from tabvote.sources.submissions import read_submissions, write_submissions
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    read_table,
    collect_rows,
)


def test_csv_writer_output_round_trips(spark, tmp_path):
    rng, buffer = random.Random(2), io.StringIO()

    def generate_edge_case_text() -> str | None:
        return "".join(rng.choices('"",, \\a\t\0é𝐁', k=rng.randrange(6))) or None

    rows = [
        (row_id, generate_edge_case_text(), generate_edge_case_text())
        for row_id in range(2000)
    ]
    csv.writer(buffer).writerows([("Id", "A", "B"), *rows[:1000]])
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(rows[1000:])
    (tmp_path / "rows.csv").write_text(buffer.getvalue(), encoding="utf-8-sig")
    fields = [Field("Id", "id", "int"), Field("A", "a"), Field("B", "b")]
    assert_same_rows(csv_scan(spark, str(tmp_path / "rows.csv"), fields), rows)


@pytest.mark.parametrize("split_bytes", [1 << 20, 150])
def test_quoted_newlines_are_preserved_across_input_splits(
    spark, tmp_path, settings, split_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    rng = random.Random(3)
    rows = [
        (row_id, "x" + "".join(rng.choices('""\n\n\r,a', k=rng.randrange(12))))
        for row_id in range(300)
    ]
    rows.append((300, "long\n" * 200))
    for file_name, file_rows in {"a.csv": rows[::2], "b.csv": rows[1::2]}.items():
        with open(tmp_path / file_name, "w", newline="") as file:
            csv.writer(file).writerows([("Id", "Two\nlines"), *file_rows])
    assert_same_rows(
        csv_scan(
            spark,
            str(tmp_path),
            [Field("Id", "id", "int"), Field("Two\nlines", "text")],
        ),
        rows,
    )


def test_record_assembly_parallelism_scales_with_split_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "LINES_PER_RUN", 7)
    monkeypatch.setattr(csv_records, "BYTES_PER_TASK", 10_000)
    rng = random.Random(4)
    path = str(tmp_path / "rows.csv")
    rows = [
        (row_id, "x" + "".join(rng.choices('""\n\n\r,é', k=rng.randrange(12))))
        for row_id in range(300)
    ]
    rows.insert(100, (300, "long\n" * 50))
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([*[()] * 20, ("Id", "Text"), *rows])
    assert (
        len(
            csv_records.assemble_records(
                csv_files.read_lines(spark, path), multi_line=True
            ).inputFiles()
        )
        > 16
    )
    assert_same_rows(
        csv_scan(spark, path, [Field("Id", "id", "int"), Field("Text", "text")]), rows
    )


def test_header_detection_avoids_full_rescan(spark, tmp_path, monkeypatch):
    rows = [(row_id, "two\nlines") for row_id in range(5000)]
    path = str(tmp_path / "rows.csv")
    with open(path, "w", newline="") as file:
        csv.writer(file).writerows([("Id", "Text"), *rows])
    captured, materialize = {}, files.materialize
    monkeypatch.setattr(
        files,
        "materialize",
        lambda df, purpose: materialize(captured.setdefault(purpose, df), purpose),
    )
    assert_same_rows(
        csv_scan(spark, path, [Field("Id", "id", "int"), Field("Text", "text")]), rows
    )
    for purpose in ("csv-starts", "csv-headers"):
        assert spark.read.parquet(*captured[purpose].inputFiles()).count() < 20


def test_schema_inference_includes_multiline_records(spark, tmp_path):
    (tmp_path / "rows.csv").write_text('Id,Text\n1,"a\nb"\n2.5,"c\nd"\n3,"e\nf"\n')
    assert_same_rows(
        csv_scan(spark, str(tmp_path)), [(1.0, "a\nb"), (2.5, "c\nd"), (3.0, "e\nf")]
    )


@pytest.mark.parametrize("min_quoted_share", [0, 1])
def test_edge_case_records_parse_consistently_across_run_boundaries(
    spark, tmp_path, monkeypatch, min_quoted_share
):
    monkeypatch.setattr(csv_records, "MIN_QUOTED_SHARE", min_quoted_share)
    monkeypatch.setattr(csv_records, "LINES_PER_RUN", 13)
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 40)
    # Synthetic edge cases: duplicate, all-null, blank, short, corrupt and oversized records.
    oversized_line = '4,"' + "x" * 40
    edge_case_csv = (
        f'1,"a\n\nb"\r\n1,"a\n\nb"\n,\n\n2\nthree,"c"\n{oversized_line}\n5,y"\n'
    )
    (tmp_path / "rows.csv").write_text("\r\n\nA,B\n" + edge_case_csv * 13)
    (tmp_path / "blank.csv").write_text("\n\n")
    (tmp_path / "empty.csv").write_text("")
    df = csv_scan(
        spark,
        str(tmp_path / "*.csv"),
        [Field("A", "a", "int"), Field("B", "b")],
        str(tmp_path / "out"),
    )
    assert_same_rows(df, [(1, "a\n\nb"), (1, "a\n\nb"), (None, None)] * 13)
    rejected = [
        (text, "wrong_field_count") for text in ("2", oversized_line, '5,y"')
    ] + [('three,"c"', "bad_value")]
    assert_same_rows(
        read_table(tmp_path / "out", "rejected_lines").drop("file_name"), rejected * 13
    )


def test_unterminated_quote_is_rejected_in_bounded_chunks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 40)
    (tmp_path / "rows.csv").write_text('A,B\n1,fine\n2,"open\n' + "3,lost\n" * 30)
    df = csv_scan(
        spark,
        str(tmp_path / "rows.csv"),
        [Field("A", "a"), Field("B", "b")],
        str(tmp_path / "out"),
    )
    rejected_chunks = read_table(tmp_path / "out", "rejected_lines")[
        "line_text"
    ].to_pylist()
    assert collect_rows(df) == [("1", "fine")]
    assert (
        max(map(len, rejected_chunks)) < 50
        and sum(chunk.count("lost") for chunk in rejected_chunks) == 30
    )


@pytest.mark.parametrize("max_broadcast_headers", [100, 0])
def test_columns_are_matched_by_name_and_rejections_reported(
    spark, tmp_path, monkeypatch, max_broadcast_headers
):
    monkeypatch.setattr(csv_files, "MAX_BROADCAST_HEADERS", max_broadcast_headers)
    (tmp_path / "usual.csv").write_text("A,B\n1,x\nword,y\n")
    (tmp_path / "other.csv").write_text('\nNote,"B",A\nignored,z,3\n')
    with pytest.warns(UserWarning, match="1 CSV lines were rejected"):
        df = csv_scan(spark, str(tmp_path), [Field("A", "a", "int"), Field("B", "b")])
    assert_same_rows(df, [(1, "x"), (3, "z")])


def test_key_lookup_prunes_bucket_partitions(spark, monkeypatch):
    monkeypatch.setattr(keyed, "ROWS_PER_BUCKET", 100)
    result = keyed.BucketedTable(spark.range(2000), "id").rows_for(
        create_df(spark, "id int", 7, 1234)
    )
    assert {(7,), (1234,)} < set(collect_rows(result)) and result.count() < 300
    assert "PartitionFilters: [key_bucket" in get_physical_plan(result)


def test_only_inputs_too_small_to_split_need_repartitioning(spark, medium, settings):
    df = spark.read.parquet(f"{medium}/passengers_train.parquet")
    assert files.is_too_small_to_split(df, 8)
    settings({"spark.sql.files.maxPartitionBytes": 100_000})
    assert not files.is_too_small_to_split(df, 8)


def test_schema_inference_uses_all_values_and_keeps_dates_as_strings(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Id,Age,Ticket,Day\n1,20,7,2025-03-01\n")
    (tmp_path / "b.csv").write_text("Id,Age,Ticket,Day\n2,NA,T2,2025-03-02\n")
    df = csv_scan(spark, str(tmp_path))
    assert df.dtypes == [
        ("Id", "bigint"),
        ("Age", "double"),
        ("Ticket", "string"),
        ("Day", "string"),
    ]
    assert_same_rows(df, [(1, 20.0, "7", "2025-03-01"), (2, None, "T2", "2025-03-02")])


def test_header_is_skipped_once_per_file_across_splits(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": 1000})
    (tmp_path / "rows.csv").write_text("Id\n7\n" * 1000)
    df = csv_scan(
        spark,
        str(tmp_path / "rows.csv"),
        [Field("Id", "id", "int")],
        str(tmp_path / "out"),
    )
    assert collect_rows(df) == [(7,)] * 1000
    assert "Window" not in get_physical_plan(df)
    assert (
        collect_rows(read_table(tmp_path / "out", "rejected_lines").drop("file_name"))
        == [("Id", "bad_value")] * 999
    )


def test_missing_file_or_header_mismatch_raises(spark, tmp_path):
    path = tmp_path / "rows.csv"
    fields = [Field("A", "a"), Field("B", "b")]
    with pytest.raises(FileNotFoundError, match="rows.csv"):
        csv_scan(spark, str(path), fields)
    path.write_text("B,a\n1,2\n")
    with pytest.raises(
        ValueError, match="rows.csv does not have the expected header: it lacks A"
    ):
        csv_scan(spark, str(path), fields)


def test_rerun_overwrites_all_submissions_and_preserves_other_files(
    spark, tmp_path, settings
):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    path = str(tmp_path)
    schema = "model string, id bigint, label double"
    (tmp_path / "notes.txt").write_text("keep")
    write_submissions(
        create_df(spark, schema, ("old", 1, 1.0), ("new", 2, 1.0)),
        "id",
        "label",
        path,
        ["model"],
    )
    write_submissions(
        create_df(spark, schema, ("new", 2**40, 0.0)), "id", "label", path, ["model"]
    )
    assert collect_rows(
        read_submissions(spark, path, "id", "label", ["model string"])
    ) == [("new", 2**40, 0)]
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_single_file_submission_is_sorted_and_enforces_row_limit(
    spark, tmp_path, monkeypatch
):
    labels = create_df(spark, "id bigint, label double", (3, 1.0), (1, 0.0), (2, 1.0))
    write_submissions(labels, "id", "label", str(tmp_path / "out"), single_file=True)
    [output_file] = tmp_path.glob("out/submission/*.csv")
    assert output_file.read_text() == "PassengerId,Survived\n1,0\n2,1\n3,1\n"
    monkeypatch.setattr(submissions, "MAX_SINGLE_FILE_ROWS", 2)
    with pytest.raises(TooLargeError):
        write_submissions(
            labels, "id", "label", str(tmp_path / "out"), single_file=True
        )
    write_submissions(
        labels.withColumn("model", labels.id % 2),
        "id",
        "label",
        str(tmp_path),
        ["model"],
        True,
    )


def test_params_file_can_be_written_edited_and_read(spark, tmp_path):
    path = tmp_path / "params.json"
    with pytest.raises(FileNotFoundError, match="parameter file"):
        read_params(spark, str(path))
    write_params(spark, str(path), {"boosted_trees": {"max_depth": 6}})
    path.write_text(path.read_text().replace("boosted_trees", "lightgbm"))
    assert read_params(spark, str(path), ["boosted_trees"]) == {
        "boosted_trees": {"max_depth": 6}
    }
    with pytest.raises(
        ValueError, match="no parameters for ft_transformer, logistic_regression"
    ):
        read_params(spark, str(path))


def test_sweep_documents_preserve_integers_and_load_with_multiline_json(
    spark, tmp_path
):
    sweep_dir = tmp_path / "best_params_by_sweep"
    with pytest.raises(FileNotFoundError, match=sweep_dir.name):
        read_sweep_documents(spark, str(sweep_dir))
    best_trials = [
        (1, "boosted_trees", '{"max_depth": 6}'),
        (2, "logistic_regression", '{"C": 1.0}'),
    ]
    write_sweep_documents(
        create_df(
            spark, "sweep_id bigint, model_family string, params string", *best_trials
        ),
        str(tmp_path),
    )
    assert sorted(
        line
        for path in sweep_dir.glob("part-*")
        for line in path.read_text().splitlines()
    ) == [
        '{"sweep_id": 1, "boosted_trees": {"max_depth": 6}}',
        '{"sweep_id": 2, "logistic_regression": {"C": 1.0}}',
    ]
    (sweep_dir / "by_hand.json").write_text(
        json.dumps({"logistic_regression": {"solver": "saga"}}, indent=4)
    )
    expected = [
        (1, "boosted_trees", "max_depth", 6.0, None),
        (2, "logistic_regression", "C", 1.0, None),
        (None, "logistic_regression", "solver", None, "saga"),
    ]
    assert_same_rows(read_sweep_documents(spark, str(sweep_dir)), expected)


class TestIncrementalTable:
    SCHEMA = "key int, version int"

    @pytest.fixture
    def table(self, spark, tmp_path):
        deduplicate = partial(latest_per_key, keys=["key"], order=["version"])
        return IncrementalTable(
            spark,
            str(tmp_path / "table"),
            self.SCHEMA,
            deduplicate,
            commits_per_snapshot=3,
        )

    def test_commit_is_idempotent_per_commit_number(self, spark, table):
        assert collect_rows(table.read()) == []
        assert table.commit(create_df(spark, self.SCHEMA, (1, 1)), number=0)
        assert not table.commit(create_df(spark, self.SCHEMA, (2, 1)), number=0)
        assert collect_rows(table.read()) == [(1, 1)]

    def test_failed_commit_leaves_table_unchanged(self, spark, table):
        table.commit(create_df(spark, self.SCHEMA, (1, 1)))
        with pytest.raises(PySparkException):
            table.commit(
                spark.range(8).selectExpr(
                    "int(id) AS key", "if(id < 7, 2, raise_error('stop')) AS version"
                )
            )
        assert collect_rows(table.read()) == [(1, 1)]

    def test_snapshots_preserve_rows_and_limit_files_read(self, spark, table):
        for commit_number in range(8):
            table.commit(
                create_df(
                    spark,
                    self.SCHEMA,
                    (commit_number % 3, commit_number),
                    (9, -commit_number),
                ).coalesce(1)
            )
            assert len(table.read().inputFiles()) <= 3
        assert_same_rows(table.read(), [(0, 6), (1, 7), (2, 5), (9, 0)])
        assert not table.commit(create_df(spark, self.SCHEMA, (0, 99)), number=2)
        assert len(table.superseded()) == 8

    def test_appends_use_tiered_compaction(self, spark, tmp_path):
        for key in range(14):
            table = IncrementalTable(
                spark, str(tmp_path), self.SCHEMA, commits_per_snapshot=3
            )
            table.commit(create_df(spark, self.SCHEMA, (key, 0)))
        assert_same_rows(table.read(), [(key, 0) for key in range(14)])
        assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 4


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert files.scratch_path(spark, "a").startswith(
        spark.sparkContext.getCheckpointDir()
    )
    assert files.scratch_path(spark, "a") != files.scratch_path(spark, "a")


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.shared_folder(mock_spark)
