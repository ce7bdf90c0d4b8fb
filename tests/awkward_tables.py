"""Edge-case tables for a test data directory. All names, lines and numbers are synthetic."""

import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN = float("nan")
FT = "ft_transformer"
GBT = "boosted_trees"
LOGREG = "logistic_regression"
STATIC_TABLES = (
    "trial_queue",
    "param_file",
    "saved_inputs",
    "saved_weights",
    "saved_trees",
)


def timestamp_at(hours: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


TRAIN_ROWS = [
    (1, 0, 3, "Alder, Mr. Tom", "male", 20.0, 0, 0, "T1", 8.0, None, "S"),
    (2, 0, 3, 'Birch, Mr. Ned "Red", Jr', "male", 31.0, 1, 0, "T1", 10.0, "", "S"),
    (3, 0, 3, "Cedar, Mr. Sam", "Male", NAN, 0, 0, "t1", 0.0, "F G73", "C"),
    (4, 1, 1, "Dale, Mrs. Ann", "female", 40.0, 1, 2, "T1 ", 80.0, "C23 C25", "C"),
    (
        5,
        1,
        1,
        "Elm, the Countess. of Fen",
        "female ",
        None,
        0,
        0,
        "",
        100.0,
        " B7",
        None,
    ),
    (6, 1, 2, "Fir,\tMaster. Leo", "male", 0.5, 1, 1, None, 20.0, "é1", "Q"),
    (7, 1, 2, "van St. Gorse, Miss. Ivy", "female", 18.0, 0, 0, "T7", NAN, "Ａ", ""),
    (8, 0, 2, None, "", None, 0, 0, "T7", None, "𝐁2", "s"),
    (-9, 0, 10, "", "male", -0.0, 0, 0, "Ａ", 14.0, None, " "),
    (
        2**40,
        1,
        10,
        "x" * 20_000 + " Miss. Long",
        "female",
        0.0,
        3,
        1,
        "𝐁",
        None,
        None,
        "Q",
    ),
    (11, 0, 1, "Ünal, Mrs.\nMr. Two", "female", 41.0, 0, 1, "", None, None, "S"),
]

SCORING_ROWS = [
    (1, 3, "Hazel, Mr. Kit", "male", 60.0, 0, 0, "T1", None, None, "W"),
    (20, 1, "Ivo, Dr. Max", "unknown", None, 0, 1, "T20", NAN, "Z9", None),
    (21, 3, "Juniper, Master. Eli", "male", 4.0, 3, 1, None, 30.0, None, "C"),
    (22, 2, "Kale, mr. Rob", "male", 51.0, 0, 0, "T22", 16.0, "𝐂", ""),
    (23, 3, "Larch, Master. Ode", "", NAN, 0, 0, "T22", 7.0, None, "Q"),
]

_COMPLETE_PASSENGER_FIELDS = (
    3,
    "Maple, Mr. Al",
    "male",
    30.0,
    0,
    0,
    "T1",
    9.0,
    None,
    "S",
)
FEED_ROWS = [
    (1, 20, timestamp_at(1), timestamp_at(1), *_COMPLETE_PASSENGER_FIELDS),
    (1, 20, timestamp_at(1), timestamp_at(1), *_COMPLETE_PASSENGER_FIELDS),
    (
        2,
        20,
        timestamp_at(1),
        timestamp_at(2),
        1,
        "Maple, Mrs. Bo",
        "female",
        NAN,
        1,
        0,
        "",
        None,
        "B1",
        "",
    ),
    (3, 20, timestamp_at(0), timestamp_at(90), *_COMPLETE_PASSENGER_FIELDS),
    (
        4,
        20,
        timestamp_at(5),
        timestamp_at(5),
        4,
        "Maple, Mr. Al",
        "male",
        30.0,
        0,
        0,
        "T1",
        None,
        None,
        "S",
    ),
    (5, 30, timestamp_at(23.999), timestamp_at(25), *[None] * 10),
    (
        6,
        31,
        timestamp_at(24),
        timestamp_at(25),
        4,
        None,
        "",
        None,
        0,
        0,
        " ",
        0.0,
        "",
        "W",
    ),
    (
        7,
        21,
        timestamp_at(30),
        timestamp_at(30),
        3,
        "Oak, Miss. Di",
        "female",
        9.0,
        None,
        1,
        "T9",
        5.0,
        "𝐁",
        "C",
    ),
    (
        8,
        32,
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        timestamp_at(0),
        *_COMPLETE_PASSENGER_FIELDS,
    ),
]

_HEADER = (
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
)
# These files intentionally contain malformed lines.
CSV_FILES = {
    "train_a.csv": [
        _HEADER,
        '1,0,3,"Birch, Mr. Ned ""Red"", Jr",male,31,1,0,T2,10,,S',
        '1,0,3,"Birch, Mr. Ned ""Red"", Jr",male,31,1,0,T2,10,,S',
        '"+2","01",3,"Back\\, Mr. Slash\\",male,.5,0,0,\\N,1.e1,"NA",""',
        '3,1,1,"""",female,#N/A N/A,0,0, NA,-7.5E-1,null,"C',
        '4,1,1,NaN,female,None,0,0,T4,nan,n/a,"',
        '5,1,1,"' + '""long, ' * 20_000 + ' Mrs. End",female,2,0,0,T5,3,A1,"Q""',
        "",
        " ",
        _HEADER,
        '6,0,3,"Cut, Mr. Sho',
        "7,0,3,Unquoted, Mr. Comma,male,1,0,0,T7,1,,S",
        "8,2,3,Label,male,1,0,0,T8,1,,S",
        "9,,3,No label,male,1,0,0,T9,1,,S",
        "10,0,3,No sex,NA,1,0,0,T10,1,,S",
        "11,0,3,Spaced,male, 1,0,0,T11,1,,S",
        "12,0,3.0,Fraction,male,1,0,0,T12,1,,S",
        "13,0,3,Too large,male,1,2147483648,0,T13,1,,S",
        "14,0,3,Infinite,male,1,0,0,T14,1e999,,S",
        "15,0,3,Suffix,male,1d,0,0,T15,1,,S",
        "١٦,0,3,Other digits,male,1,0,0,T16,1,,S",
    ],
    "train_header_only.csv": [_HEADER],
    "test_a.csv": [
        _HEADER.replace("Survived,", ""),
        '9223372036854775807,3,"Hazel, Mr. Kit",male,60,0,0,9223372036854775808,,,Q',
        "21,1,#1,male,7,0,0,12,1e2,,2025-03-01",
        "22,0,3,With a label,male,1,0,0,T,1,,S",
    ],
}

MODEL_SCORE_ROWS = [
    (1, 1, FT, 1, 2.0, timestamp_at(1)),
    (1, 1, FT, 1, 2.0, timestamp_at(1)),
    (2, 1, FT, 1, -2.0, timestamp_at(1)),
    (3, 1, FT, 1, NAN, timestamp_at(30)),
    (4, 1, GBT, 1, 1000.0, timestamp_at(23.99)),
    (5, 1, GBT, 1, -1.0, timestamp_at(0)),
    (6, 1, LOGREG, 1, 0.0, timestamp_at(24)),
    (7, 1, FT, 4, 1e-300, timestamp_at(2)),
    (8, 1, GBT, 4, -1000.0, timestamp_at(2)),
    (9, 1, LOGREG, 4, None, timestamp_at(2)),
    (10, 2, LOGREG, 999, 1.0, timestamp_at(3)),
    (11, 3, FT, 5, NAN, timestamp_at(3)),
    (12, -4, GBT, 2**40, 0.5, timestamp_at(50)),
]

# Per-epoch validation logits for label 1. Early stopping cases: a tie that does not count as an improvement,
# a late loss minimum, and stopping on the final epoch.
_VAL_LOGITS_BY_FIT = {
    1: [0, 1, 1, 0.5, 0.7, 0.9, 0.8, 5],
    2: [1, 0, 0, 0, 0, 0],
    3: [0, NAN, -1, -1, NAN, -1, -1],
    4: [NAN],
}
EPOCH_BATCH_ROWS = [
    *(
        (100 * fit_id + epoch, fit_id, epoch, "val", [1], [logit])
        for fit_id, logits in _VAL_LOGITS_BY_FIT.items()
        for epoch, logit in enumerate(logits, 1)
    ),
    (1, 5, 1, "train", [0, 1, 1, 0], [800.0, -800.0, 0.0, 0.0]),
    (1, 5, 1, "train", [0, 1, 1, 0], [800.0, -800.0, 0.0, 0.0]),
    (2, 5, 1, "train", [1, None, 1, 0], [0.25, 1.0, None, NAN]),
    (3, 5, 2, "train", [], []),
]

_EDGE_CASE_JSON = '{\n "C": 1.2345678901234567e-07,\r\n "c": "0.5", "é": "a\\"}\\n{"}'
TRIAL_LOG_ROWS = [
    (
        1,
        1,
        LOGREG,
        0,
        "complete",
        0.7,
        '{"C": 1, "solver": "saga"}',
        None,
        timestamp_at(1),
    ),
    (3, 1, LOGREG, 1, "complete", 0.8, '{"C": 2}', None, timestamp_at(2)),
    (2, 1, LOGREG, 1, "complete", 0.8, _EDGE_CASE_JSON, None, timestamp_at(9)),
    (4, 1, LOGREG, 2, "complete", NAN, '{"C": 3}', None, timestamp_at(3)),
    (5, 1, LOGREG, 3, "pruned", 0.9, '{"C": 4}', None, timestamp_at(3)),
    (5, 1, LOGREG, 3, "pruned", 0.9, '{"C": 4}', None, timestamp_at(3)),
    (
        6,
        1,
        GBT,
        40,
        "complete",
        0.0,
        '{"n_estimators": 642, "subsample": 0.30000000000000004}',
        None,
        timestamp_at(4),
    ),
    (7, 2, FT, 0, "failed", 0.0, "{}", "boom " * 1000, timestamp_at(5)),
    (8, 2, FT, 29, "complete", None, "{}", None, timestamp_at(5)),
    (9, 3, FT, 1, "running", None, "{}", None, timestamp_at(5)),
    (10, 3, FT, 2, "complete", 0.5, "{}", None, timestamp_at(5)),
]


def manifest_lines() -> list[tuple]:
    lines = [
        (file_name, line_no, text)
        for file_name, file_lines in CSV_FILES.items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    return [
        (index, file_name, file_name.startswith("train"), line_no, text)
        for index, (file_name, line_no, text) in enumerate(lines)
    ]


def write_edge_case_tables(
    folder: Path, template_dir: str, **overrides: list[tuple]
) -> str:
    """Write the edge-case tables to ``folder`` using the schemas in ``template_dir``, and copy its static tables."""
    tables = {
        "passengers_train": TRAIN_ROWS,
        "passengers_score": SCORING_ROWS,
        "passenger_feed": FEED_ROWS,
        "manifest_lines": manifest_lines(),
        "model_scores": MODEL_SCORE_ROWS,
        "epoch_batches": EPOCH_BATCH_ROWS,
        "trial_log": TRIAL_LOG_ROWS,
    }
    folder.mkdir(exist_ok=True)
    for name in STATIC_TABLES:
        shutil.copyfile(
            Path(template_dir) / f"{name}.parquet", folder / f"{name}.parquet"
        )
    for name, rows in (tables | overrides).items():
        schema = pq.read_schema(Path(template_dir) / f"{name}.parquet")
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)
