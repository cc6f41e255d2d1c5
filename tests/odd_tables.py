"""Small input tables covering edge cases. All names, tickets and malformed lines are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from foldwise.sources.tables import SCHEMAS
from tests.support import InputTables, sigmoid

NAMES = [
    "Abel, Mr. Tom",
    "Abel, Mrs. Ann (Mr)",
    "Abel, Mrs. Eve",
    "Mrozek, Dona. Ines",
    "Colby, Master. Al",
    'Vane, Miss. "Bo", of\\ Nowhere',
    " spaced, no title ",
    "line\nbreak\r\nand\rmore",
    'only "quotes"\\',
    "𠮷Mr, Countess Ria",
    "Dré, MR. Caps",
    "#hash. Ms",
    "",
    ",",
    "NA",
    "x" * 3_000 + " Jonkheer",
]
LINES = [
    '1,1,3,"Abel, Mr. ""Tom""",male,22,1,0,A 1,7.25,,S',
    '1,0,3,"Abel, Mr. Tom",male,23.5,1,0,"A 1",7.25,NA,"S"\r',
    '-2,"1",01,"",NA,"NA",,, ,-0.5,"""",',
    "3,1,3,plain,female,1,1,0,t,1,c,S\r\r",
    '4,1,3,stray"quote,male,22,1,0,t,7,,S',
    '5,1,3,"open,male,22,1,0,t,7,,S',
    '6,1,3,"closed"early,male,22,1,0,t,7,,S',
    '6,1,3,n,male,22,1,0,t,7,,S,"',
    "7,1,3,short",
    "8,1,3,n,male,22,1,0,t,7,,S,long",
    "9,1,3,n,male,old,1,0,t,7,,S",
    "10,1,3,n,male,22.,1,0,t,7,,S",
    "11,1,3,n,male,1e2,1,0,t,7,,S",
    "12,1,3,n,male, 22,1,0,t,7,,S",
    "13,1,+3,n,male,22,1,0,t,7,,S",
    "14,1,3.0,n,male,22,1,0,t,7,,S",
    "15,1,٣,n,male,22,1,0,t,7,,S",
    "16,1,2147483648,n,male,22,1,0,t,7,,S",
    "16,1,3\n,n,male,22,1,0,t,7,,S",
    "9223372036854775808,1,3,n,male,22,1,0,t,7,,S",
    f"17,1,3,n,male,{'9' * 400},1,0,t,7,,S",
    "NA,7,3,n,male,22,1,0,t,7,,S",
    "18,2,3,n,male,22,1,0,t,7,,S",
    "19,,3,n,male,22,1,0,t,7,,S",
    "20,yes,3,n,male,22,1,0,t,7,,S",
    '21,0,3,"' + 'a""' * 20_000 + '",male,22,1,0,t,7,,S',
    "1,2,unlabelled,male,30,0,0,t,9,,Q",
    "",
    "\r",
    " ",
    None,
]

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_MODELS = [
    "cond_forest",
    "newton_boost",
    "gain_trees",
    "elastic_net",
    "small_tree",
    "neural_net",
]


def timestamp_at(hours: float) -> datetime:
    return datetime(2024, 3, 1) + timedelta(hours=float(hours))


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    schema = pa.schema((column, _TYPES[data_type]) for column, data_type in fields)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_edge_case_tables(folder: Path) -> InputTables:
    rng = np.random.default_rng(5)

    def choice(options):
        return options[rng.integers(len(options))]

    def make_passenger() -> tuple:
        pclass = choice([1, 2, 3, 3])
        age = (
            None
            if rng.random() < 0.2
            else float(rng.integers(1, 100) / 2 + 8 * (3 - pclass))
        )
        fare = (
            choice([None, 0.0, -4.25, 900.0])
            if rng.random() < 0.1
            else round(rng.lognormal(4.5 - pclass, 0.4), 2)
        )
        sex = choice(["female"] * 7 + ["male"] * 11 + ["Female", "male "])
        ticket = choice([None, "", "NA", "007", "7", *(f"T{i}" for i in range(40))])
        cabin = choice([None, "", " ", "A1", "a1", "B2 B3", "𠮷9"])
        port = choice([None, "", "s", "C", "Q"] + ["S"] * 6)
        return (
            pclass,
            choice(NAMES),
            sex,
            age,
            choice([0, 0, 1, 4]),
            choice([0, 0, 1, 2]),
            ticket,
            fare,
            cabin,
            port,
        )

    # Skew: one passenger is duplicated in a third of the training rows and some test rows. IDs overlap across tables.
    duplicate = (3, "Many, Mr. Same", "male", 30.0, 2, 0, "BLOCK", 8.0, None, "S")
    train_rows = [make_passenger() for _ in range(240)] + [duplicate] * 120
    train_ids = [2**53 + 1, 2**53, *range(-3, len(train_rows) - 5)]
    labels = [
        int(rng.random() < sigmoid(1 + 2.5 * (p[2] == "female") - p[0]))
        for p in train_rows
    ]
    outliers = [
        (1, "Odd, Dr. One", "other", -1.0, 8, 9, "new", 5_000.0, "Z1", "N"),
        (2, "Odd, Dr. Two", "female", 0.0, 0, 7, "t1", -50.0, "", ""),
        (3, "Odd, Dr. Three", "male", None, 0, 0, None, None, None, None),
    ]
    test_rows = list(
        enumerate(
            [
                *outliers,
                *train_rows[:5],
                *[duplicate] * 4,
                *(make_passenger() for _ in range(60)),
            ]
        )
    )

    member_scores, tuning_scores = [], []
    for (i, (passenger_id, label)), repeat_no in product(
        enumerate(zip(train_ids[:90], labels)), (1, 2, 3)
    ):
        fold_no = i // repeat_no % 5 + 1
        for strength, model in zip((1.4, 1.2, 1.0, 0.9, 0.8, -0.5), _MODELS):
            prob = float(sigmoid(strength * (2 * label - 1) + rng.normal(0, 2.2)))
            prob = round(prob * 2) / 2 if model == "small_tree" else prob
            is_null = rng.random() < 0.01 or (model, repeat_no, fold_no) == (
                "neural_net",
                2,
                3,
            )
            row = (
                passenger_id,
                model,
                repeat_no,
                fold_no,
                label,
                None if is_null else prob,
                timestamp_at(rng.integers(72)),
            )
            member_scores += [row] * choice([1] * 30 + [0, 2, 3])
        noise = rng.normal(0, 1.5)
        for candidate, strength in {
            1: 1.0,
            2: 1.0,
            3: 0.1,
            4: 0.9,
            5: 0.5,
            6: 0.6,
            99: 2.0,
        }.items():
            is_null = (candidate, repeat_no, fold_no) == (5, 1, 2)
            prob = (
                None
                if is_null
                else round(float(sigmoid(strength * (2 * label - 1) + noise)), 2)
            )
            tuning_scores += [
                (passenger_id, candidate, repeat_no, fold_no, label, prob)
            ] * choice([1] * 20 + [2])
    member_scores += [
        (train_ids[0], "one_row", 1, 1, labels[0], 0.5, timestamp_at(23.999)),
        (train_ids[0], "all_null", 1, 1, labels[0], None, timestamp_at(24)),
        *(
            (10_000 + i, "Élan.v2", 1, 1, i % 2, 0.25, timestamp_at(1))
            for i in range(4)
        ),
    ]

    submissions = []
    for passenger_id, _ in test_rows:
        base = passenger_id % 2
        preds = {
            "run_1": choice([base, base, 1 - base, None]),
            "run_2": choice([base] * 9 + [None]),
            "run_3": 1 - base,
        }
        preds |= {"run_4": choice([0, 1, None])} if passenger_id % 3 == 0 else {}
        hours = {"run_1": choice([1, 99]), "run_2": 2, "run_3": 3, "run_4": 3}
        submissions += [
            (passenger_id, run, pred, timestamp_at(hours[run]))
            for run, pred in preds.items()
        ] * choice([1, 1, 2])
    submissions += [
        (777, "Run_2", 1, timestamp_at(0)),
        (778, "run_4", 1, timestamp_at(0)),
        (779, "run_3", 0, timestamp_at(0)),
        (0, "empty", None, timestamp_at(9)),
    ]

    raw_values = [None, "", "12", "-3.50", "1e3", " 4", "4\n", ".5", "C", "٣"]
    columns = ["age", "fare", "cabin", "embarked", "Age", "berth"]
    overrides = [
        (
            i,
            choice([0, 0, 0, 1, 2, 3, 300, 9_999]),
            choice(columns),
            choice(raw_values),
            timestamp_at(i % 3),
        )
        for i in range(90)
    ]
    files = {1: ("train", 5), 2: ("test", 5), 3: ("Train", 4), 4: ("train", 1)}
    lines = [
        (file_id, line_no, layout, line, timestamp_at(hour))
        for file_id, (layout, hour) in files.items()
        for line_no, line in enumerate([LINES[0], *LINES], start=1)
    ]

    rows_by_table = {
        "passengers_train": [
            (passenger_id, label, *row)
            for passenger_id, label, row in zip(train_ids, labels, train_rows)
        ],
        "passengers_test": [(passenger_id, *row) for passenger_id, row in test_rows],
        "manifest_lines": lines + lines[::7],
        "cell_overrides": overrides + overrides[::5],
        "submission_template": [
            (passenger_id, 0) for passenger_id in (*range(2, len(test_rows)), 5_000)
        ],
        "past_submissions": submissions,
        "member_scores": member_scores,
        "tuning_scores": tuning_scores,
        "tuning_candidates": [
            (i, "forest" if i < 5 else "boost", f"size={i}") for i in range(1, 8)
        ],
    }
    for name, rows in rows_by_table.items():
        write_table(
            folder / f"{name}.parquet",
            name,
            [rows[i] for i in rng.permutation(len(rows))],
        )
    return InputTables(str(folder))
