"""Small datasets full of the values that break comparisons. Every row is made up for the tests."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from snapdiff.sources.dataset import PAIRS, SCHEMAS, table_path
from snapdiff.sources.literals import as_schema

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
KEY_VALUES = (None, 0, -1, 1, 2, 255, 256, -256, -257, INT_MIN, INT_MAX)

TEXTS = (
    None,
    "",
    "  ",
    "N/A",
    "n/a",
    "a",
    "A",
    "a ",
    " a",
    "a\t",
    "a\u00a0",
    "é",
    "e\u0301",
    'x,"y"\\\r\nz',
)
WEIGHTS = (
    None,
    0.0,
    -0.0,
    float("nan"),
    float("inf"),
    float("-inf"),
    1.98,
    1.9800000190734863,
    1.99,
    1e300,
)

# A mix of valid and deliberately malformed lines.
RAW_LINES = (
    *(
        "1,2",
        " 1 , 2 ",
        "007,-0",
        ",",
        "  ,NULL",
        "NULL,NULL",
        f"{INT_MAX},{INT_MIN}",
        "0" * 3000 + "5,1",
        "9,9",
    ),
    *(
        None,
        "",
        "1",
        "1;2",
        "1,2,",
        "id1,id2",
        "null,1",
        "+1,2",
        "1.0,2",
        "1e3,2",
        "-,2",
        "--1,2",
        "1 2,3",
        '"1","2"',
    ),
    *(
        f"{INT_MAX + 1},1",
        f"1,{INT_MIN - 1}",
        "9" * 3000 + ",1",
        "1,\t2",
        "1,2\n",
        "1,2\r",
        "\u0661,2",
        "1,\u00a02",
    ),
)


def write_rows(path, schema: str, rows: Sequence[Sequence]) -> None:
    arrow_schema = to_arrow_schema(as_schema(schema))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        path,
    )


def write_dataset(folder, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write a complete dataset. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        write_rows(table_path(folder, name), schema, tables.get(name, []))
    return str(folder)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = {}
    for pair in ("nulls", "drift"):
        old, new = PAIRS[pair]
        tables[old] = _assign_random_ids(
            rng, _random_keys(rng, 150) + [(None, None)] * rng.randint(0, 6)
        )
        tables[new] = _assign_random_ids(rng, _random_keys(rng, 200, (*KEY_VALUES, 77)))
    shared_keys = _random_keys(rng, 40, (1, 2, 3, INT_MAX))
    tables["original_clean"] = _assign_random_ids(rng, shared_keys)
    tables["replacement_clean"] = _assign_random_ids(
        rng, shared_keys + _random_keys(rng, 60)
    )

    records = [_random_record(rng) for _ in range(120)]
    edited = [
        tuple(
            rng.choice([old] * 5 + [new]) for old, new in zip(row, _random_record(rng))
        )
        for row in records[20:]
    ]
    tables["original_records"] = _assign_random_ids(rng, records + records[:25])
    tables["replacement_records"] = _assign_random_ids(rng, edited + records[15:30])
    tables["snapshot_history"] = _random_history(rng)
    tables["load_lines"] = generate_delivered_lines(rng)
    tables["key_remaps"] = _random_remaps(rng)

    old_ids, new_ids = (
        [None, 12345, *(row[0] for row in tables[name])] for name in PAIRS["records"]
    )
    reviews = [
        (rng.choice(old_ids), rng.choice(new_ids), rng.choice([True, False, None]))
        for _ in range(80)
    ]
    tables["match_reviews"] = _assign_random_ids(rng, reviews + reviews[:10])

    items = [_random_item(rng) for _ in range(90)]
    tables["original_items"] = _assign_random_ids(rng, items + items[:20])
    tables["replacement_items"] = _assign_random_ids(
        rng, [_migrate_item(rng, item) for item in items[10:] + items[15:20]]
    )
    return tables


def generate_delivered_lines(rng: random.Random) -> list[tuple]:
    """Generate first deliveries for all ``RAW_LINES``, plus exact duplicates and redeliveries whose text may differ."""
    # This time falls in the daylight saving gap in America/New_York.
    start = datetime(2024, 3, 10, 2, 30)
    rows = []
    for line_id, first_text in enumerate(RAW_LINES * 2):
        received_at = start + timedelta(hours=rng.randint(0, 60))
        for text in [
            first_text,
            *rng.choices([first_text, *rng.sample(RAW_LINES, 2)], k=rng.randint(0, 2)),
        ]:
            sent_at = rng.choice(
                [
                    None,
                    start,
                    datetime(1969, 12, 31, 23, 59, 59, 999999),
                    received_at + timedelta(days=2),
                ]
            )
            rows += [
                (line_id, rng.randint(1, 6), sent_at, received_at, text)
            ] * rng.choice([1, 1, 2])
            received_at += rng.choice([timedelta(microseconds=1), timedelta(days=1)])
    rng.shuffle(rows)
    return rows


def _random_keys(
    rng: random.Random, n: int, values: Sequence = KEY_VALUES
) -> list[tuple]:
    return [(rng.choice(values), rng.choice(values)) for _ in range(n)]


def _assign_random_ids(rng: random.Random, rows: Sequence[tuple]) -> list[tuple]:
    """Prepend a unique random ID to each row, drawn from a mix of dense, negative and sparse values."""
    ids = rng.sample(
        [*range(-70, len(rows)), *range(2**53, 2**53 + 20), -(2**61), 2**61], len(rows)
    )
    return [(row_id, *row) for row_id, row in zip(ids, rows)]


def _random_record(rng: random.Random) -> tuple:
    return (
        *rng.choices(TEXTS, k=4),
        rng.choice(
            [
                None,
                Decimal("0.00"),
                Decimal("-0.01"),
                Decimal("12.34"),
                Decimal("999999999999.99"),
            ]
        ),
        rng.choice(WEIGHTS),
        rng.choice([None, True, False]),
        rng.choice(
            [
                None,
                date(1900, 1, 1),
                date(1600, 2, 29),
                date(2024, 2, 29),
                date(9999, 12, 31),
            ]
        ),
        rng.choice(
            [
                None,
                datetime(2024, 3, 10, 2, 30),
                datetime(2024, 3, 10, 2, 30, 0, 1),
                datetime(1969, 1, 1),
            ]
        ),
        rng.choice([*TEXTS, "long " * 9000, "long " * 9000 + "tail"]),
    )


def _random_item(rng: random.Random) -> tuple:
    return (
        rng.choice([None, *range(20)]),
        *rng.choices(TEXTS, k=2),
        rng.choice(KEY_VALUES),
        rng.choice([None, Decimal("0.00"), Decimal("2.00"), Decimal("9999999.99")]),
        rng.choice([None, 0.0, -0.0, float("nan"), 0.5, 0.1]),
        rng.choice([None, date(1900, 1, 1), date(2024, 3, 10)]),
        rng.choice([None, 1]),
        rng.choice([None, [], [None], [1, 2], [2, 1]]),
        rng.choice([None, {}, {"material": "tin"}, {"width": 1, "height": 2}]),
        rng.choice(TEXTS),
        rng.choice(KEY_VALUES),
    )


def _migrate_item(rng: random.Random, item: tuple) -> tuple:
    item_no, depot, label, quantity, price, weight, day, _, bins, box, shelf, _ = item
    dimensions = {
        name: value for name, value in (box or {}).items() if name != "material"
    }
    return (
        *(item_no, depot, label, rng.choice([quantity] * 9 + [2**40])),
        rng.choice([price] * 9 + [Decimal("2.0001")]),
        weight and abs(weight),
        day
        and datetime(day.year, day.month, day.day, 0, 0, 0, rng.choice([0] * 9 + [1])),
        *("A", bins, rng.choice([dimensions or None, {**dimensions, "depth": 3}])),
        *(rng.choice([shelf, label]), rng.choice([price, Decimal(2)])),
    )


def _random_history(rng: random.Random) -> list[tuple]:
    rows = []
    for day in (
        date(2023, 12, 31),
        *(date(2024, 3, day_of_month) for day_of_month in (1, 2, 3, 9, 10, 11)),
    ):
        end_of_day = datetime(day.year, day.month, day.day, 23, 59, 59, 999999)
        for key in (
            _random_keys(rng, 30, KEY_VALUES[:5]) + [(7, 7)] * 2 + [(8, day.day)]
        ):
            delay = rng.choice(
                [
                    timedelta(0),
                    timedelta(0),
                    timedelta(microseconds=1),
                    timedelta(days=-2),
                ]
            )
            rows.append((rng.choice([None, *range(40)]), day, end_of_day + delay, *key))
    return rows + rows[:10]


def _random_remaps(rng: random.Random) -> list[tuple]:
    chain = rng.sample(range(1000, 2000), 20)
    remaps = [
        (1, 2),
        (2, 255),
        (256, 0),
        (-1, -1),
        (INT_MAX, INT_MIN),
        (INT_MIN, INT_MAX),
        (-256, INT_MAX),
    ]
    remaps += [
        (-257, 5),
        (-257, None),
        (None, 1),
        (40, 41),
        (40, 40),
        *zip(chain, chain[1:]),
    ]
    remaps += _random_keys(rng, 30, (None, *range(100, 125)))
    return [(row_id, *remap) for row_id, remap in enumerate(remaps)]
