"""Small campaign tables with edge cases and data quality issues. All values are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

HEADER = (
    "id,Gender,Age,Driving_License,Region_Code,Previously_Insured,Vehicle_Age,Vehicle_Damage,"
    "Annual_Premium,Policy_Sales_Channel,Vintage,Response"
)

_FEATURE_FIELDS = [
    ("gender", pa.string()),
    ("age", pa.int32()),
    ("driving_license", pa.string()),
    ("region_code", pa.string()),
    ("previously_insured", pa.string()),
    ("vehicle_age", pa.string()),
    ("vehicle_damage", pa.string()),
    ("annual_premium", pa.float64()),
    ("policy_sales_channel", pa.string()),
    ("vintage", pa.int32()),
]
_CONTACT_FIELDS = [("id", pa.int64()), *_FEATURE_FIELDS, ("response", pa.int32())]
_INFERRED_TYPES = {
    "driving_license": pa.int32(),
    "region_code": pa.float64(),
    "previously_insured": pa.int32(),
    "policy_sales_channel": pa.float64(),
}
SCHEMAS = {
    "policyholders": pa.schema(_CONTACT_FIELDS),
    "past_campaign": pa.schema(dict(_CONTACT_FIELDS) | _INFERRED_TYPES),
    "new_leads": pa.schema(
        [
            ("message_id", pa.int64()),
            *_CONTACT_FIELDS[:-1],
            ("updated_at", pa.timestamp("us")),
        ]
    ),
    "model_scores": pa.schema(
        {
            "score_id": pa.int64(),
            "model_name": pa.string(),
            "id": pa.int64(),
            "data_split": pa.string(),
            "response": pa.int32(),
            "raw_prediction": pa.list_(pa.float64()),
            "probability": pa.list_(pa.float64()),
            "prediction": pa.float64(),
            "scored_at": pa.timestamp("us"),
        }
    ),
    "export_lines": pa.schema(
        {
            "line_id": pa.int64(),
            "file_name": pa.string(),
            "line_no": pa.int32(),
            "line_text": pa.string(),
        }
    ),
    "code_names": pa.schema(
        dict.fromkeys(["column_name", "code", "display_name"], pa.string())
    ),
}

_HOT_ID = 2**33
_LONG_NOTE = 'said "later", call again \\ {soon}; ' * 300
_EDGE_CASE_STRINGS = [
    None,
    None,
    "",
    " ",
    "N/A",
    "café",
    "café",
    "～",
    "\U0001f697",
    "it's",
]


def write_table(
    data_dir: Path, name: str, rows: list[dict], part: str | None = None
) -> None:
    """Write a table as one Parquet file or, with ``part``, add a part file to its directory."""
    path = data_dir / f"{name}.parquet"
    if part:
        path.mkdir(parents=True, exist_ok=True)
        path /= f"{part}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[name]), path)


def write_empty_tables(data_dir: Path) -> str:
    for name in SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)


def write_edge_case_tables(data_dir: Path) -> str:
    for name, rows in edge_case_rows().items():
        write_table(data_dir, name, rows)
    return str(data_dir)


def edge_case_rows() -> dict[str, list[dict]]:
    rng = random.Random(7)
    code_names = [
        ("gender", "Male", "Female"),
        ("gender", "Female", "Woman"),
        ("gender", "", "Not given"),
        ("region_code", "1", "Never matches"),
        ("vehicle_age", _LONG_NOTE, "A note"),
        ("no_such_column", "Yes", "Unused"),
        *[
            ("policy_sales_channel", f"{code}.0", f"Agents {code // 3}")
            for code in range(9)
        ],
    ]
    lines = [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, file_lines in edge_case_exports().items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    return {
        "policyholders": _with_duplicates(
            rng, [_random_contact(rng) for _ in range(500)]
        ),
        "past_campaign": _with_duplicates(
            rng, [_random_past_contact(rng) for _ in range(150)]
        ),
        "new_leads": _with_duplicates(rng, [_random_lead(rng, i) for i in range(150)]),
        "model_scores": _with_duplicates(
            rng, [_random_score_record(rng, i) for i in range(600)]
        ),
        "export_lines": [line | {"line_id": i} for i, line in enumerate(lines)],
        "code_names": [
            dict(zip(SCHEMAS["code_names"].names, row, strict=True))
            for row in code_names
        ],
    }


def edge_case_exports() -> dict[str, list[str]]:
    """Return CSV lines by file name. Many of the lines are deliberately malformed."""
    rng = random.Random(11)

    def make_line(**overrides: str) -> str:
        contact = _random_valid_contact(rng)
        return ",".join(
            overrides.get(name, str(value)) for name, value in contact.items()
        )

    ages = [
        "",
        '""',
        '"41"',
        "+41",
        "007",
        "41.0",
        " 41",
        "4 1",
        "٤١",
        "2147483648",
        "-",
    ]
    premiums = [
        "2.5E4",
        "1e+3",
        ".5",
        "5.",
        "-0",
        '"1,200.5"',
        "NaN",
        "Infinity",
        "1d",
        "0x1",
        ".",
    ]
    texts = [
        '"a,b"',
        '"say ""hi"""',
        '""""',
        '"open',
        'str"ay',
        '"shut"x',
        ' "late"',
        "a\\",
        "#1",
    ]
    edge_case_lines = [
        *[make_line(age=age) for age in ages],
        *[make_line(annual_premium=premium) for premium in premiums],
        *[make_line(vehicle_age=text) for text in texts],
        make_line(vehicle_age='"' + _LONG_NOTE.replace('"', '""') * 20 + '"'),
        make_line(vintage="99999999999", response="yes"),
        make_line(vintage="-2147483648"),
        make_line(response="yes"),
        make_line(response=""),
        make_line(id=""),
        make_line(id="#5"),
        make_line(gender=" Male "),
        make_line() + ",",
        make_line().rpartition(",")[0],
        make_line().replace(",", ";"),
        ",,,,,,,,,,,",
        HEADER,
        "",
        "   ",
        "\t.",
    ]
    valid_lines = [make_line() for _ in range(300)]
    return {
        "plain.csv": [HEADER, *valid_lines, valid_lines[0]],
        "damaged 100%+.csv": [HEADER.lower(), *edge_case_lines],
        "header_only.csv": [HEADER],
        "broken_header.csv": ['id,"Gender', make_line()],
        "narrow.csv": [
            '"a ""b""",,c',
            "1,,99999999999999999999",
            "3000000000,,2",
            "x,y",
        ],
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 10)
    rng.shuffle(all_rows)
    return all_rows


def _maybe_edge_case(
    rng: random.Random, default: object, edge_cases: list, chance: float = 0.08
) -> object:
    return rng.choice(edge_cases) if rng.random() < chance else default


def _random_customer_id(rng: random.Random, n_customers: int) -> int:
    return _HOT_ID + _maybe_edge_case(
        rng, rng.randrange(n_customers), [0], chance=1 / 3
    )


def _random_timestamp(rng: random.Random) -> datetime | None:
    return _maybe_edge_case(
        rng, datetime(2024, 3, 1) + timedelta(hours=6 * rng.randrange(12)), [None]
    )


def _random_valid_contact(rng: random.Random) -> dict:
    age = rng.randint(19, 84)
    damage = rng.choice(["Yes", "No"])
    insured = rng.choice("01")
    is_likely_responder = damage == "Yes" and insured == "0" and 30 <= age <= 60
    return {
        "id": _random_customer_id(rng, 2000),
        "gender": rng.choice(["Female", "Male"]),
        "age": age,
        "driving_license": "1",
        "region_code": f"{rng.randrange(5)}.0",
        "previously_insured": insured,
        "vehicle_age": rng.choice(["< 1 Year", "1-2 Year", "> 2 Years"]),
        "vehicle_damage": damage,
        "annual_premium": _maybe_edge_case(
            rng, round(rng.lognormvariate(10, 0.4), 2), [4180.0]
        ),
        "policy_sales_channel": _maybe_edge_case(
            rng, f"{rng.randrange(12)}.0", ["7.0"], 1 / 3
        ),
        "vintage": rng.randint(5, 365),
        "response": int(rng.random() < (0.85 if is_likely_responder else 0.05)),
    }


def _random_contact(rng: random.Random) -> dict:
    edge_cases = {
        name: _EDGE_CASE_STRINGS
        for name, data_type in _FEATURE_FIELDS
        if data_type == pa.string()
    } | {
        "age": [None, 0, 999],
        "driving_license": [None, "0"],
        "vehicle_age": [None, _LONG_NOTE],
        "annual_premium": [
            None,
            math.nan,
            math.inf,
            -math.inf,
            -0.0,
            0.0,
            -900.5,
            9999999.99,
        ],
        "vintage": [None, -999, 9999],
        "response": [None, -1, 9],
    }
    contact = _random_valid_contact(rng)
    return contact | {
        name: _maybe_edge_case(rng, contact[name], values)
        for name, values in edge_cases.items()
    }


def _random_past_contact(rng: random.Random) -> dict:
    return _random_contact(rng) | {
        "id": _random_customer_id(rng, 60),
        "driving_license": rng.choice([0, 1, None]),
        "region_code": rng.choice([28.0, 3.0, 0.5, math.nan, None]),
        "previously_insured": rng.choice([0, 1, None]),
        "policy_sales_channel": rng.choice([73.0, 73.0, 73.5, 8.0, math.nan, None]),
    }


def _random_lead(rng: random.Random, message_id: int) -> dict:
    contact = _random_contact(rng)
    del contact["response"]
    return contact | {
        "message_id": message_id,
        "id": _random_customer_id(rng, 50),
        "region_code": _maybe_edge_case(
            rng, contact["region_code"], ["99.0", "7.0"], 0.2
        ),
        "vehicle_damage": _maybe_edge_case(rng, contact["vehicle_damage"], ["Unknown"]),
        "updated_at": _random_timestamp(rng),
    }


def _random_score_record(rng: random.Random, score_id: int) -> dict:
    model = rng.choice(
        ["smooth", "smooth", "tied", "clustered", "no_responders", "train_only"]
    )
    probability = rng.random()
    response = int(model != "no_responders" and rng.random() < probability)
    score = {"tied": round(probability, 1), "clustered": 0.5 + probability * 1e-12}.get(
        model, probability
    )
    malformed_vectors = [
        None,
        [],
        [0.5],
        [0.5, None],
        [0.5, math.nan],
        [0.0, -0.0],
        [0.0, math.inf, 1.0],
    ]
    data_split = "train" if model == "train_only" else rng.choice(["train", "test"])
    return {
        "score_id": score_id,
        "model_name": model,
        "id": _random_customer_id(rng, 80),
        "data_split": _maybe_edge_case(rng, data_split, [None, "Test"]),
        "response": _maybe_edge_case(rng, response, [None, 9]),
        "raw_prediction": _maybe_edge_case(
            rng, [0.0, float(round(rng.gauss(probability * 8, 3)))], malformed_vectors
        ),
        "probability": _maybe_edge_case(rng, [1 - score, score], malformed_vectors),
        "prediction": _maybe_edge_case(
            rng, float(probability > 0.5), [None, math.nan, 0.5]
        ),
        "scored_at": _random_timestamp(rng),
    }
