"""Synthetic test data. None of it describes real people, and much of it is intentionally corrupted."""

from __future__ import annotations

import datetime
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riskcube.functions.intake import VALID_RANGES
from riskcube.plans.warehouse import Warehouse
from riskcube.presets import (
    ANSWER_TYPES,
    ANSWER_COLUMNS,
    DIMENSIONS,
    HEALTH_STAR,
    LABEL,
    MEASURES,
)
from riskcube.sources.storage import Folder
from riskcube.sources.tables import TABLE_TYPES

NAN, INF = math.nan, math.inf
START_TIME = datetime.datetime(2025, 3, 1, tzinfo=datetime.UTC)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}
ORDER_TYPES = {
    "o_orderkey": "bigint",
    "o_custkey": "bigint",
    "o_orderstatus": "string",
    "o_totalprice": "double",
    "o_orderdate": "timestamp_ntz",
    "o_orderpriority": "string",
}
LINEITEM_TYPES = {
    "l_linenumber": "int",
    "l_quantity": "double",
    "l_extendedprice": "double",
    "l_discount": "double",
    "l_returnflag": "string",
    "l_linestatus": "string",
    "l_shipdate": "timestamp_ntz",
}
ALL_TABLE_TYPES = {
    **TABLE_TYPES,
    **HEALTH_STAR.table_types,
    "orders": ORDER_TYPES,
    "lineitem": LINEITEM_TYPES,
}

# Synthetic values, intentionally corrupted.
INVALID_NUMERIC_STRINGS = [
    None,
    "",
    " ",
    "NA",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "2f",
    "0x1",
    "1,0",
    "1_0",
    "ALL",
    ".",
    "1e",
]
INVALID_NUMERIC_STRINGS += [
    "1\n",
    "\N{ARABIC-INDIC DIGIT THREE}",
    "\N{NO-BREAK SPACE}1",
    "1 2",
    "--1",
    "x" * 5000,
]
EDGE_CASE_NUMERIC_STRINGS = [
    "-0.0",
    " 1 ",
    "\t1.0\t",
    "+01",
    "10E-1",
    "1.",
    ".5",
    "-1",
    "9",
    "88",
    "1e-999",
]


def make_arrow_table(
    rows: Iterable[Mapping | Sequence], column_types: Mapping[str, str]
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(column_types, row))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in column_types.items()}),
    )


def make_df(
    spark: SparkSession,
    schema: str | Mapping[str, str],
    rows: Iterable[Mapping | Sequence],
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema such as 'a bigint, b double' or a column-to-type mapping."""
    column_types = (
        dict(column.split() for column in schema.split(","))
        if isinstance(schema, str)
        else schema
    )
    return spark.createDataFrame(make_arrow_table(rows, column_types))


def write_table(
    folder: str | Path,
    name: str,
    rows: Iterable[Mapping | Sequence],
    file_name: str = "",
) -> None:
    """Write rows to a single Parquet file using the schema of the standard table ``name``."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, ALL_TABLE_TYPES[name]),
        Path(folder, f"{file_name or name}.parquet"),
    )


def make_raw_answers(**overrides: object) -> dict[str, str | None]:
    """Return a complete set of answers as strings. Unless overridden, bmi is 25 and every other answer is 1."""
    answers = {**dict.fromkeys(ANSWER_COLUMNS, 1), "bmi": 25, **overrides}
    return {
        name: None if value is None else str(value) for name, value in answers.items()
    }


def update(
    update_id: int, patient_id: int | None, day: int | None, **overrides: object
) -> dict:
    changed_at = None if day is None else START_TIME + datetime.timedelta(days=day)
    return {
        "update_id": update_id,
        "patient_id": patient_id,
        "changed_at": changed_at,
        **make_raw_answers(**overrides),
    }


def form(form_id: int, **overrides: object) -> dict:
    """Return a valid intake form. Inputs default to their minimum, except weight and height (bmi = weight_kg / 4)."""
    inputs = {name: low for name, (low, _) in VALID_RANGES.items()} | {
        "height_cm": 200.0,
        "weight_kg": 88.0,
    }
    return {
        "form_id": form_id,
        "site_id": 1,
        "submitted_at": START_TIME,
        **inputs,
        **overrides,
    }


def make_small_warehouse(folder: Folder, ages: Sequence[int]) -> Warehouse:
    """Write one patient per age, with ids from 0, a unique demographic key and 1 for every other answer."""
    defaults = dict.fromkeys(ANSWER_COLUMNS, 1) | dict.fromkeys(HEALTH_STAR.keys, 0)
    patients = [
        defaults | {"patient_id": i, "demographic_key": i, "age": age}
        for i, age in enumerate(ages)
    ]
    for table in HEALTH_STAR.table_types:
        write_table(
            folder.path,
            table,
            (
                patients
                if table in ("dim_demographic", HEALTH_STAR.fact_table)
                else [defaults]
            ),
        )
    return Warehouse(folder)


def generate_respondent(rng: random.Random) -> dict:
    """Generate typed answers whose label depends on age, blood pressure and bmi. cholcheck is always 1."""
    answers = {name: int(rng.random() < 0.1) for name in ANSWER_COLUMNS}
    answers.update(
        age=rng.choice([2, 9, 9, 10, 13]),
        sex=rng.randint(0, 1),
        education=rng.randint(4, 6),
        income=rng.randint(1, 8),
        genhlth=rng.randint(1, 5),
        highbp=rng.randint(0, 1),
        cholcheck=1,
        bmi=round(rng.gauss(28, 6), 2),
        physhlth=float(rng.choice([0, 0, 0, 3, 30])),
        menthlth=float(rng.choice([0, 0, 5])),
    )
    log_odds = (
        0.15 * answers["age"] + 1.3 * answers["highbp"] + 0.12 * answers["bmi"] - 7
    )
    answers[LABEL] = int(rng.random() < 1 / (1 + math.exp(-log_odds)))
    return answers


def _corrupt_row(
    rng: random.Random,
    row: Mapping,
    column_types: Mapping[str, str],
    probability: float,
) -> dict:
    bad_values = {
        "string": INVALID_NUMERIC_STRINGS + EDGE_CASE_NUMERIC_STRINGS,
        "double": [None, NAN, INF, -INF, -0.0],
        "bigint": [None, None, 2],
    }
    return {
        name: (
            rng.choice(bad_values[column_types[name]])
            if rng.random() < probability
            else value
        )
        for name, value in row.items()
    }


def _generate_dirty_answers(rng: random.Random) -> dict:
    raw_answers = {
        name: rng.choice([str(value), str(float(value))])
        for name, value in generate_respondent(rng).items()
    }
    return _corrupt_row(rng, raw_answers, dict.fromkeys(ANSWER_COLUMNS, "string"), 0.01)


def _generate_ids(rng: random.Random, count: int) -> list[int]:
    """Generate shuffled unique ids: a sample from a narrow range plus extreme bigint values."""
    ids = [*rng.sample(range(-5000, 9000), count - 3), -(2**63), 2**53 + 1, 2**63 - 1]
    rng.shuffle(ids)
    return ids


def _generate_timestamp(rng: random.Random) -> datetime.datetime:
    return START_TIME + datetime.timedelta(
        days=rng.randint(0, 3), microseconds=rng.choice([-1, 0, 5 * 10**10])
    )


def _format_csv_line(values: Iterable[str | None], quote_all: bool) -> str:
    fields = [(value or "").replace("\n", "") for value in values]
    return ",".join(
        '"' + field.replace('"', '""') + '"' if quote_all or "," in field else field
        for field in fields
    )


def generate_delivery_files(rng: random.Random) -> list[list[str]]:
    """Generate CSV files, each as a list of lines, with varied header layouts and malformed records."""
    files = [
        ["", "   ", "\N{BYTE ORDER MARK}\r"],
        [",".join(ANSWER_COLUMNS)],
        ['age,"sex', "1,1", "1"],
        ["\t", "1"],
    ]
    layouts = [
        (list(ANSWER_COLUMNS), 900),
        (["remarks", *rng.sample(ANSWER_COLUMNS, 22), "age"], 300),
        ([name for name in ANSWER_COLUMNS if name not in ("bmi", "age")], 30),
        (list(ANSWER_COLUMNS[::-1]), 300),
    ]
    for index, (header, row_count) in enumerate(layouts):
        rows = [
            _generate_dirty_answers(rng) | {"remarks": 'said "no", twice'}
            for _ in range(row_count)
        ]
        lines = [
            _format_csv_line([row[name] for name in header], quote_all=index == 1)
            for row in rows
        ]
        valid_line = lines[0]
        bad_lines = [
            "",
            "  ",
            "1,0",
            ",",
            valid_line + ",extra",
            '"' + valid_line,
            '1"1',
            '"1"1,2',
            '1, "2"',
            '"",""""',
            "1\r2",
        ]
        for line in [
            *bad_lines,
            ",".join(header),
            valid_line,
            "\N{BYTE ORDER MARK}" * 2 + valid_line,
            valid_line + "\r\r",
        ]:
            lines.insert(rng.randrange(len(lines)), line)
        header_line = _format_csv_line(
            [name.upper() if index % 2 else name for name in header],
            quote_all=index == 1,
        )
        files.append(
            [
                "",
                "\N{BYTE ORDER MARK}" + header_line,
                *(line + "\r" * (index == 3) for line in lines),
            ]
        )
    confusable_header = (
        ",".join(ANSWER_COLUMNS)
        .replace("smoker", "smo\N{KELVIN SIGN}er")
        .replace("sex", " sex")
    )
    return [*files, [confusable_header, ",".join("1" * 22)], files[-1]]


def _generate_warehouse_tables(
    rng: random.Random, patient_ids: Sequence[int]
) -> dict[str, list[dict]]:
    tables = {}
    foreign_keys = {}
    dangling_keys = [None, 115, 116, 1, 2**63 - 1]
    for dimension in DIMENSIONS:
        rows = [
            _corrupt_row(rng, generate_respondent(rng), ANSWER_TYPES, 0.04)
            for _ in range(60)
        ]
        tables[dimension.table] = [
            {**row, dimension.key: 2 * key - 6}
            for key, row in enumerate([*rows, rows[0]])
        ]
        foreign_keys[dimension.key] = [*range(-6, 100, 2), *[0] * 30, 114]
    tables[HEALTH_STAR.fact_table] = [
        _corrupt_row(rng, generate_respondent(rng), ANSWER_TYPES, 0.03)
        | {
            key: rng.choice(dangling_keys if rng.random() < 0.01 else valid_keys)
            for key, valid_keys in foreign_keys.items()
        }
        | {"patient_id": patient_id}
        for patient_id in patient_ids
    ]
    return tables


def _generate_score_record(rng: random.Random, patient_ids: Sequence[int]) -> dict:
    label = int(rng.random() < 0.3)
    raw_score = rng.betavariate(2 + label, 3)
    # Names that differ only in case, whitespace or Unicode normalization identify different models.
    score, observed_label, model_name = rng.choice(
        [
            *[(raw_score, label, "caf\N{LATIN SMALL LETTER E WITH ACUTE}")] * 4,
            (round(raw_score, 1), label, "cafe\N{COMBINING ACUTE ACCENT}"),
            (round(raw_score, 2), label, 'it\'s "odd" \\ /'),
            (1.0 - label, label, "backwards"),
            (0.5, label, "Backwards "),
            (raw_score, 0, ""),
            (raw_score, 1, "ALL"),
            (None, label, "margins"),
        ]
    )
    row = {
        "score": score,
        "margin": rng.choice([None, 0.0, -3000.0, -695.0, 800.0, raw_score]),
        LABEL: observed_label,
    }
    patient_id = (
        patient_ids[0]
        if rng.random() < 0.33
        else rng.choice([*patient_ids[:50], rng.choice(patient_ids), 10**6])
    )
    return _corrupt_row(rng, row, TABLE_TYPES["model_scores"], 0.03) | {
        "patient_id": patient_id,
        "model_name": model_name,
        "scored_at": _generate_timestamp(rng),
    }


def _generate_intake_form(rng: random.Random, form_id: int) -> dict:
    inputs = {
        name: rng.choice([low, high, rng.randint(low, high)])
        for name, (low, high) in VALID_RANGES.items()
    }
    inputs |= rng.choice(
        [{}, {"height_cm": 200.0, "weight_kg": rng.choice([100.0, 120.0])}]
    )
    invalid_inputs = [
        {"height_cm": 0.0},
        {"height_cm": 1e-200},
        {"raw_age": -(2**63)},
        {"raw_age": 1968},
        {"highbp": 2**62},
    ]
    inputs |= rng.choice(invalid_inputs) if rng.random() < 0.03 else {}
    inputs = _corrupt_row(rng, inputs, TABLE_TYPES["intake_forms"], 0.01)
    return form(
        form_id,
        site_id=rng.choice([None, 1, 2]),
        submitted_at=_generate_timestamp(rng),
        **inputs,
    )


def write_edge_case_tables(folder: Path) -> None:
    """Write every input table with nulls, NaNs, duplicates, ties, skewed keys and extreme ids."""
    rng = random.Random(7)
    patient_ids = _generate_ids(rng, 3000)
    updated_ids = [
        *patient_ids[:100],
        *[patient_ids[0]] * 60,
        *range(10**6, 10**6 + 40),
        None,
    ]
    updates = [
        update(i, rng.choice(updated_ids), rng.choice([None, 0, 1, 2]))
        | _generate_dirty_answers(rng)
        for i in _generate_ids(rng, 500)
    ]
    forms = [_generate_intake_form(rng, form_id) for form_id in _generate_ids(rng, 600)]
    prices = [None, NAN, INF, -0.0, 0.0]
    strings = ["F", "R", "f", "R ", "", "ALL", None]
    dates = [
        None,
        datetime.datetime(1999, 12, 31, 23, 59),
        datetime.datetime(2000, 1, 1),
    ]

    tables = _generate_warehouse_tables(rng, patient_ids) | {
        "survey_raw": [
            {
                "record_id": i,
                "site_id": rng.choice([17, 17, None, rng.randint(1, 40)]),
                **_generate_dirty_answers(rng),
            }
            for i in _generate_ids(rng, 3000)
        ],
        "survey_lines": [
            (7 * file_no - 20, 9 * line_no - 50, line)
            for file_no, lines in enumerate(generate_delivery_files(rng))
            for line_no, line in enumerate(lines)
        ],
        "survey_updates": updates + updates[:60],
        "study_rows": [
            {
                "study_id": i,
                "holdout": rng.random() < 0.4,
                **_corrupt_row(rng, generate_respondent(rng), ANSWER_TYPES, 0.005),
            }
            | {"cholcheck": 1}
            | {name: NAN for name in MEASURES if rng.random() < 0.02}
            for i in _generate_ids(rng, 3000)
        ],
        "model_scores": [_generate_score_record(rng, patient_ids) for _ in range(1500)]
        * 2,
        "intake_forms": forms + forms[:40] + forms[:1] * 300,
        "orders": [
            (i, *map(rng.choice, ([None, 5, i % 90], strings, prices, dates, strings)))
            for i in _generate_ids(rng, 400)
        ],
        "lineitem": [
            (
                rng.choice([1, None]),
                None,
                rng.choice([*prices, *[1e6 + rng.random()] * 9]),
                0.1,
                rng.choice(strings),
            )
            + (rng.choice([None, "ALL", "ALL"]), rng.choice(dates))
            for _ in range(4000)
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(folder, name, rows)
