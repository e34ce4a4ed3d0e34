"""Small edge-case datasets for every input table.

All data, including the deliberately malformed CSV lines, is synthetic.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyfit.sources.tables import AUCTION_CSV, HOUSING_CSV, SCHEMAS

NAN = math.nan
N_FILES = 4

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
_NAMES = [
    None,
    "",
    " ",
    "ann",
    "Ann",
    "ann ",
    "caf\u00e9",
    "cafe\u0301",
    'say "hi", ok',
    "\uff5a",
    "\U0001f600",
]


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as several Parquet files and return the data directory."""
    for name, rows in tables.items():
        fields = (field.split() for field in SCHEMAS[name].split(", "))
        schema = pa.schema(
            (column.strip("`"), _ARROW_TYPES[dtype]) for column, dtype in fields
        )
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(N_FILES):
            records = [dict(zip(schema.names, row)) for row in rows[part::N_FILES]]
            pq.write_table(
                pa.Table.from_pylist(records, schema),
                data_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(data_dir)


def _inject_dirty_value(rng, value, rate=0.02):
    if rng.random() >= rate:
        return value
    return rng.choice([None, NAN, value * 10]) if isinstance(value, float) else None


def _make_bids(rng):
    start = datetime(2024, 1, 31, 23, 59, 59, 999_999)
    amounts = [
        None,
        NAN,
        0.0,
        -3.25,
        5.0,
        99.0,
        399.0,
        400.0,
        450.5,
        500.0,
        501.0,
        12_345_678.0,
    ]
    rows = [
        (
            bid_id,
            rng.choice(
                [
                    None,
                    0,
                    -7,
                    2**31 - 1,
                    2**31,
                    -(2**31) - 1,
                    2**62 + 1,
                    1643075711,
                    1643075711,
                ]
            ),
            rng.choice(amounts),
            "busy" if bid_id % 3 == 0 else rng.choice(_NAMES),
            _inject_dirty_value(rng, rng.choice([0.99, 10.0, 25.5]), 0.1),
            _inject_dirty_value(rng, rng.randrange(100, 9000) / 100, 0.1),
            rng.choice([*_NAMES, "a b\tc\u00a0d", "long " * 400]),
            rng.choice(
                [
                    None,
                    start,
                    start + timedelta(microseconds=1),
                    start + timedelta(days=200),
                ]
            ),
        )
        for bid_id in range(1, 300)
    ]
    rows += [
        (900 + n, 5, 0.1, "flat", 0.1, float(n), "one opening bid", start)
        for n in range(7)
    ]
    rows += [
        (910 + n, 5, 0.1, "flat", float(n), 0.1, "one price", start) for n in range(7)
    ]
    rows += [(920, 6, NAN, "silent", NAN, NAN, "no amounts", start), (921, *[None] * 7)]
    return rng.sample(rows + rows[:40] + rows[3:5], k=len(rows) + 42)


def _make_tract(rng, tract_id):
    rooms = round(rng.gauss(6, 0.8), 2)
    poverty = round(rng.uniform(2, 25), 2)
    level = rng.choice(
        [
            "Old Town",
            "Old Town",
            "Mill, East",
            "",
            "\uff5a",
            "\U0001f600",
            None,
            None,
            None,
        ]
    )
    value = round(
        -8 + 6 * rooms - 0.6 * poverty + (level == "Old Town") + rng.gauss(0, 1), 1
    )
    predictors = (
        round(rng.lognormvariate(-1, 1), 4),
        rng.choice([0.0, 0.0, 0.0, 5.0, 12.5, 80.0]),
        round(rng.uniform(1, 12), 1),
        rng.choice([0, 0, 1]),
        round(rng.uniform(0.4, 0.8), 3),
        rooms,
        round(rng.uniform(1, 99), 1),
        round(rng.uniform(1, 9), 3),
        rng.randint(1, 9),
        rng.randint(180, 700),
        round(rng.uniform(12, 24), 1),
        poverty,
    )
    return (
        tract_id,
        *(_inject_dirty_value(rng, predictor, 0.01) for predictor in predictors),
        value,
        level,
    )


def _make_tracts(rng):
    rows = [_make_tract(rng, tract_id) for tract_id in range(1, 500)]
    baseline = (0.3, 0.0, 5.0, 0, 0.5, 6.0, 50.0, 4.0, 4, 300, 18.0, 10.0)
    rows += [
        (600 + n, *baseline, value, "Old Town")
        for n, value in enumerate([20.0, 20.0, 0.0, None, NAN])
    ]
    rows += [
        (-1, *[None] * 14),
        (-2, NAN, *[None] * 12, ""),
        (-3, 0.0, NAN, *[None] * 11, "Old Town"),
    ]
    rows += [
        (2**62, *baseline[:3], 2, *baseline[4:10], 0.0, 10.0, None, "never fitted")
    ]
    return rows


def _make_csv_lines(layout, rows, edge_case_lines):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        ["NA" if cell is NAN else cell for cell in row] for row in rows
    )
    texts = [
        *buffer.getvalue().split("\n")[:-1],
        *edge_case_lines,
        *edge_case_lines[:2],
    ]
    header = ",".join(layout.fields)
    files = {
        "a.csv": [header, *texts[::2]],
        "header only.csv": [header],
        "b.csv": [header, *texts[1::2], header],
    }
    lines = [
        (name, line_no, text)
        for name, file in files.items()
        for line_no, text in enumerate(file, start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines, start=1)]


def _make_housing_lines(rng):
    trailing_fields = "0,5,0,0.5,6,50,4,4,300,18,10,21,Old Town"
    edge_case_lines = [
        "",
        f",1,{trailing_fields}",
        f'"NA",1,{trailing_fields}',
        f",x,{trailing_fields}",
        f"7.0,1,{trailing_fields}",
        f"{2**63},1,{trailing_fields}",
        f'"+0007",1.5E-1,{trailing_fields}',
        f"8,1e999,{trailing_fields}",
        f"9,1,{trailing_fields},extra",
        f'10,1,{trailing_fields}"',
        f"11,1,0,5,{2**31},0.5,6,50,4,4,300,18,10,21,",
        # These IDs fall in the test split, so their categorical level is unseen during training.
        *(
            f"{tract_id},1,{trailing_fields.replace('Old Town', 'only tested')}"
            for tract_id in (1001, 1003)
        ),
    ]
    return _make_csv_lines(HOUSING_CSV, _make_tracts(rng), edge_case_lines)


def _make_auction_lines(rng):
    edge_case_lines = [
        "",
        '1,2,"open quote,3,4,x',
        ",,,,,",
        '"1","2.5","","NA",NA,""""',
        "1,$2,a,3,4,x",
        "1, 2,a,3,4,x",
        "1,2.,a,.3,4,x",
        "1,NaN,a,3,4,x",
        "\u0661,2,a,3,4,x",
        "1,2, padded ,3,4,back\\slash",
        f"{2**63 - 1},1e308,#,3,4,NA ",
        "," * 30_000,
    ]
    return _make_csv_lines(
        AUCTION_CSV, [row[1:7] for row in _make_bids(rng)], edge_case_lines
    )


def _make_purchases(rng):
    dates = [
        None,
        "",
        "2024-02-29",
        "2023-02-29",
        "04/02/2024",
        "4/2/2024",
        "23/07/2024",
        " 2024-01-01",
    ]
    dates += [
        "2024-01-01\n",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "2011-12-30",
        "12/31/9999",
        "2024-01-01T00",
    ]
    tags = [
        None,
        "",
        ",",
        "a,b,,",
        "a, a,A,a",
        "\u96d1\u8ca8",
        ",".join(map(str, range(400))),
    ]
    rows = [
        (n, rng.choice([None, 0, 1643075711, 42]), date, tags[n % len(tags)])
        for n, date in enumerate(dates)
    ]
    return rows + rows[2:5]


def _make_date_pairs():
    dates = [
        None,
        "",
        "29-02-2024",
        "29-02-2023",
        "31-04-2020",
        "1-2-2020",
        "01-02-2020 ",
        "01/02/2020",
        "pending",
    ]
    dates += [
        "01-01-0001",
        "01-01-0000",
        "10-10-1582",
        "30-12-2011",
        "31-12-2099",
        "\u0660\u0661-01-2020",
    ]
    rows = [
        (n * 100 + m, date1, date2)
        for n, date1 in enumerate(dates)
        for m, date2 in enumerate(dates)
    ]
    return rows + rows[30:35]


def _make_appraisals(rng):
    times = [
        None,
        datetime(2024, 1, 31, 23, 59, 59),
        datetime(2024, 2, 1),
        datetime(2024, 12, 31, 12),
    ]
    rows = []
    for appraisal_id in range(200):
        value = rng.choice([None, NAN, 0.0, 20.0, *range(10, 32)])
        estimate = _inject_dirty_value(
            rng,
            float(rng.randint(-4, 4) + (value if value and value is not NAN else 20)),
            0.1,
        )
        verdict = rng.choice(["Yes", "Yes", "No", "No", "yes", "No ", None])
        rows.append(
            (
                appraisal_id,
                1,
                rng.choice(_NAMES[:5]),
                value,
                estimate,
                verdict,
                rng.choice(times),
            )
        )
    rows += [(300 + n, 1, "never yes", 0.1, float(n), "No", times[1]) for n in range(7)]
    return rows + rows[:25]


def _make_patients(rng):
    rows = []
    for patient_id in range(500):
        glucose = rng.randint(60, 200)
        mass = round(rng.uniform(18, 45), 1)
        outcome = int(
            rng.random() < 1 / (1 + math.exp(14 - 0.08 * glucose - 0.1 * mass))
        )
        readings = [rng.choice([0, *[rng.randint(10, 110)] * 5]) for _ in range(3)]
        rest = (
            mass,
            _inject_dirty_value(rng, rng.random()),
            _inject_dirty_value(rng, rng.randint(21, 80)),
        )
        rows.append(
            (
                patient_id,
                rng.randint(0, 9),
                glucose,
                *readings,
                *rest,
                rng.choice([*[outcome] * 20, None, 2]),
            )
        )
    return rows + [(1001, *[None] * 8, 1)]


def _make_flowers(rng):
    rows = [
        (
            flower_id,
            *(
                _inject_dirty_value(rng, rng.randrange(1, 80) / 10, 0.15)
                for _ in range(4)
            ),
            rng.choice(_NAMES),
        )
        for flower_id in range(60)
    ]
    return rows + [
        (2**62 + 1, 1.0, -1.0, 0.0, None, None),
        (-1, None, NAN, None, NAN, ""),
    ]


ROWS = {
    "auction_bids": _make_bids(random.Random(1)),
    "housing": _make_tracts(random.Random(2)),
    "housing_csv": _make_housing_lines(random.Random(3)),
    "auction_csv": _make_auction_lines(random.Random(4)),
    "purchases": _make_purchases(random.Random(5)),
    "date_pairs": _make_date_pairs(),
    "appraisals": _make_appraisals(random.Random(6)),
    "patients": _make_patients(random.Random(7)),
    "flowers": _make_flowers(random.Random(8)),
    "geyser_log": [(1.5, 44.0), (1.5, 44.0), (None, NAN)],
}

# Degenerate cases: single-row tables, a single class, and constant or all-missing columns.
_DEGENERATE_TRACTS = [
    (
        n,
        0.1,
        NAN if n % 2 else None,
        5.0 if n == 1001 else None,
        None,
        0.5,
        6.0,
        1.0,
        4.0,
        n % 3,
        7,
        n % 3 - 1.0,
        9.0,
    )
    + (20.0, None)
    for n in range(1000, 1012)
]
DEGENERATE_ROWS = ROWS | {
    "auction_bids": [(1, None, NAN, None, 2.5, None, None, None)],
    "housing": _DEGENERATE_TRACTS,
    "housing_csv": _make_csv_lines(HOUSING_CSV, _DEGENERATE_TRACTS, []),
    "appraisals": [(1, 1, None, 0.0, 3.0, "No", None)],
    "flowers": [(1, 2.0, NAN, None, 0.0, None)],
}
