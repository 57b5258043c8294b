"""Generate a small edge-case dataset. All of it, including corrupt text, is synthetic test data.

Regular rows give every analysis a non-empty result. Each large table is skewed, with one hot key
holding about a third of its rows. The remaining rows cover nulls, extreme values, unusual
formatting and malformed documents.
"""

import json
import math
from datetime import date, datetime, timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from macrotide.sources.datasets import BOND_DATASETS, BOND_FIELDS, SCHEMAS, dataset_path

EDGE_CASE_TEXTS = [
    "",
    " ",
    ' a,"b" ',
    "x\ny",
    "x\r\ny",
    "x\r",
    "\\N",
    "back\\",
    "#1",
    "é😀",
    "\x00z",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "-",
    "NaN",
    "nan",
    "1,250.00",
    "0",
    "-0.00",
    " 3.5",
    "1e2",
    "1e999",
    "3\n",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2019-02-30",
    "0000-01-01",
    "17/05/2016",
    "2020-1-5",
    "2020-01-05 ",
]
EDGE_CASE_DATES.append(
    "1582-10-10"
)  # Valid, although the Julian-to-Gregorian cutover skipped it.
EDGE_CASE_FLOATS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -2.5]
EDGE_CASES_BY_FIELD = {
    "trading_date": EDGE_CASE_DATES,
    "tenure": [
        None,
        "3y",
        "Y",
        "12",
        "03Y",
        "9999Y",
        "10000Y",
        "3\n",
        "3😀",
        *EDGE_CASE_TEXTS,
    ],
    "maturity_month": [
        None,
        "",
        "0",
        "13",
        "3.0",
        "+03",
        "Mar",
        "NaN",
        "99999999999999999999",
    ],
    "maturity_year": [None, "", "0", "1", "9999", "10000", "-2020", "2e3"],
}


def write_table(data_dir: str, name: str, rows: list[tuple]) -> None:
    """Write rows, given in schema column order, as a raw Parquet table in the data directory."""
    schema = to_arrow_schema(SCHEMAS[name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), dataset_path(data_dir, name))


def _maybe_inject_edge_case(
    rng: Random, default: object, edge_cases: list, probability: float = 0.03
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _assign_seq_and_shuffle(rng: Random, rows: list[tuple]) -> list[tuple]:
    """Prepend non-contiguous sequence numbers, starting below zero, and shuffle the rows."""
    numbered_rows = [((index - 50) * 10**10, *row) for index, row in enumerate(rows)]
    return rng.sample(numbered_rows, len(numbered_rows))


def _generate_price_feed(rng: Random) -> list[tuple]:
    rows = []
    for week in range(182):
        for _ in range(12):
            premise, item = rng.randint(1, 9), rng.choice([-101, -1, 0, 99, 100, 2**40])
            event_time = datetime(2022, 1, 1) + timedelta(
                weeks=week - 1, days=rng.randint(0, 6)
            )
            event_time += timedelta(
                seconds=_maybe_inject_edge_case(
                    rng, 0, [0.25, 0.75, 9000.5, 86399.999], 0.2
                )
            )
            arrival_time = event_time + timedelta(
                days=_maybe_inject_edge_case(rng, 0, [20, 45], 0.1)
            )
            price = round((4 + item % 7) * 1.004**week * (1 + premise / 40), 0)
            price = _maybe_inject_edge_case(
                rng, price, [*EDGE_CASE_FLOATS, price * 10, price * 0.7], 0.08
            )
            key = [
                _maybe_inject_edge_case(rng, part, [None], 0.02)
                for part in (event_time, premise, item)
            ]
            rows.append(
                (
                    f"prices_{arrival_time:%Y-%m}.parquet",
                    *key,
                    7.0 if item == 0 else price,
                )
            )
    rows = [row for row in rows if "2024-08" not in row[0]]
    hot_key = (datetime(2024, 4, 2), 1, 99)
    hot_prices = [rng.choice([5.0, 6.0, None]) for _ in range(1000)]
    rows += [("prices_2024-04.parquet", *hot_key, price) for price in hot_prices]
    rows += [
        ("prices_2024-03.parquet", datetime(2024, 3, 10, 0, 0, 0, 500_000), 1, 99, 1.0),
        (
            "prices_2024-03.parquet",
            datetime(2024, 3, 10, 2, 30, 0, 500_000),
            1,
            99,
            2.0,
        ),
        ("prices_2024-06.parquet", datetime(2024, 6, 30, 8), None, None, 3.0),
        ("prices_2024-07.parquet", datetime(2024, 6, 30, 8), None, None, 4.0),
        (
            "prices_2022-01.parquet",
            datetime(1969, 12, 31, 23, 59, 59, 500_000),
            77,
            5,
            1e-3,
        ),
        ("prices_2022-01.parquet", datetime(1500, 3, 1), 78, 6, 1e6),
        ("prices_2025-07.parquet", datetime(2031, 1, 1), 2, 99, 9.0),
    ]
    invalid_file_names = [
        "",
        "prices_2024-13.parquet",
        "Prices_2024-05.parquet",
        "prices_2024-05.parquet.bak",
    ]
    rows += [(name, datetime(2021, 5, 5), 3, 100, 8.0) for name in invalid_file_names]
    return _assign_seq_and_shuffle(rng, sorted(rows, key=lambda row: row[0]))


def _generate_price_archive(rng: Random, feed: list[tuple]) -> list[tuple]:
    file_names = [
        "prices_annual_2022.parquet",
        "prices_annual [old], 50%*",
        "Prices_Annual",
        "_notes",
    ]
    rows = [
        (
            _maybe_inject_edge_case(rng, file_names[0], file_names, 0.2),
            _maybe_inject_edge_case(
                rng, event_time.date().isoformat(), EDGE_CASE_DATES, 0.15
            ),
            premise,
            item,
            _maybe_inject_edge_case(rng, price, EDGE_CASE_FLOATS, 0.2),
        )
        for _, _, event_time, premise, item, price in feed
        if event_time and event_time < datetime(2022, 4, 1)
    ]
    unmatched_rows = [
        (file_names[0], day, 55, 55, 1.0)
        for day in ("2022-01-03", "0001-01-01", "9999-12-31")
    ]
    return _assign_seq_and_shuffle(rng, [*rows, *rows[:9], *unmatched_rows])


def _generate_bond_record(
    rng: Random, day: date, tenure_years: int, base_yield: float
) -> dict:
    close = (
        base_yield
        + (-0.05 if day.day in range(10, 17) else 0.08) * tenure_years
        + rng.gauss(0, 0.03)
    )
    numbers = [3.5, close - 0.02, close + 0.02, close, rng.randint(1, 400) / 2, 0.01]
    valid_values = [
        day.isoformat(),
        f"{tenure_years}Y",
        str(rng.randint(1, 12)),
        str(day.year + tenure_years - 1),
    ]
    valid_values += [f"{number:.2f}" for number in numbers]
    return {
        name: _maybe_inject_edge_case(
            rng, text, EDGE_CASES_BY_FIELD.get(name, EDGE_CASE_NUMBERS), 0.04
        )
        for name, text in zip(BOND_FIELDS, valid_values)
    }


def _generate_bond_records(rng: Random) -> list[tuple]:
    days = [date(2013, 4, 20) + timedelta(days=offset) for offset in range(40)]
    days += [date(2013, 6, 1) + timedelta(days=73 * step) for step in range(12)]
    rows = []
    for market, datasets in ((1, BOND_DATASETS), (-2, (*BOND_DATASETS[:2], "swaps"))):
        for day in days:
            base_yield = 2.0 if day == date(2013, 5, 8) else 3.0
            for dataset in datasets:
                tenures = (3, 5, 7, 10, 30) if dataset in BOND_DATASETS[:2] else (1,)
                records = [
                    _generate_bond_record(rng, day, years, base_yield)
                    for years in tenures
                ]
                rows += [(market, dataset, *record.values()) for record in records]
    quote = ("2013-05-09", "3Y", "5", "2015", None, "3.4", "3.6")
    close_variants = [rng.choice(["3.5", "3.50"]) for _ in range(550)]
    rows += [(1, BOND_DATASETS[0], *quote, close, "1", "0") for close in close_variants]
    rows += [
        (3, BOND_DATASETS[0], *quote, "3.3", "-", change)
        for change in ("0", "-0.0", "0e5")
    ]
    rows += [
        (4, BOND_DATASETS[1], "9999-12-31", text, *[None] * 8)
        for text in EDGE_CASE_TEXTS
    ]
    return _assign_seq_and_shuffle(rng, rows + rng.sample(rows, 40))


def _generate_bond_responses(rng: Random) -> list[tuple]:
    def maybe_pad(text: str | None) -> str | None:
        padding = [
            _maybe_inject_edge_case(rng, "", [" ", "\t\n", "\xa0", chr(0x3000)], 0.1)
            for _ in range(2)
        ]
        return text and text.join(padding)

    def make_body(day: date) -> str:
        data = {
            dataset: [
                {
                    maybe_pad(k): maybe_pad(v)
                    for k, v in _generate_bond_record(rng, day, years, 3.0).items()
                }
                for years in rng.choices([3, 5, 10], k=rng.choice([0, 2, 3, 3]))
            ]
            for dataset in rng.sample([*BOND_DATASETS, "swaps"], 3)
        }
        meta = _maybe_inject_edge_case(
            rng, {"last_updated": f"{day} 17:00:00"}, [None, {}], 0.2
        )
        return json.dumps({"data": data, "meta": meta}, ensure_ascii=rng.random() < 0.5)

    colliding_fields = {
        "trading_date": "2024-01-02",
        "tenure": "5Y",
        " tenure": "3Y",
        "": "",
        "new": None,
    }
    valid_json = json.dumps([colliding_fields, {}])
    edge_case_bodies = [
        *(
            None,
            "",
            " ",
            "null",
            "[]",
            "{}",
            "7",
            "<html>Busy</html>",
            '{"data": null}',
        ),
        *(
            '{"data": {}}',
            '{"data": [1]}',
            "{'data': {}}",
            '[{"data": {}}]',
            '{"data": {}} {}',
        ),
        f'{{"data": {{"government_securities": {valid_json}, "swaps": null}}, "meta": "none"}}',
        f'{{"data": {{"count": 2, "government_securities": {valid_json}, "swaps": [null, 1]}}}}',
        f'{{"data": {{"government_securities": {valid_json}}}}} trailing',
        f'{{"data": {{"government_securities": {valid_json}}}, "meta": {{"last_upd',
    ]
    days = [date(2015, 8, 12), date(2015, 8, 13), date(2024, 12, 31)]
    days += [date(2025, 6, 20), date(2025, 6, 21)]
    responses = [
        (market, day, make_body(day))
        for market in (1, -2, 9)
        for day in days
        for _ in range(4)
    ]
    responses += [(1, date(2024, 1, 2), text) for text in edge_case_bodies]
    rows = [
        (
            market,
            day,
            datetime(2025, 6, rng.randint(1, 3)),
            rng.choice([200, 200, 500, None]),
            text,
        )
        for market, day, text in rng.sample(responses, len(responses))
    ]
    return _assign_seq_and_shuffle(rng, rows)


def _generate_fund_files(rng: Random) -> list[tuple]:
    def make_record(year: int) -> dict:
        edge_case_rates = [
            None,
            "pending",
            "4.5",
            "NaN",
            "",
            True,
            [1],
            -100,
            -250.0,
            7,
        ]
        return {
            "year": _maybe_inject_edge_case(
                rng, year, [None, "2001", 2001.0, 0, 10000, 10**30, 1, 2003], 0.15
            ),
            "dividend": _maybe_inject_edge_case(
                rng, rng.randint(8, 16) / 2, edge_case_rates, 0.15
            ),
            "bonus": _maybe_inject_edge_case(rng, 0.25, edge_case_rates, 0.15),
        }

    sources = [
        {"name": "Bulletin", "url": None, "notes": " two\nlines "},
        {},
        {"name": "Bulletin"},
    ]
    rows = []
    for index, name in enumerate([*EDGE_CASE_TEXTS, "a.json", "b", "c", "d"]):
        data = [make_record(year) for year in rng.sample([*range(2000, 2026)], 14)]
        envelope = {"data": data, "meta": {"data_sources": sources[: index % 4]}}
        rows.append((f"{name}.json", json.dumps(envelope, indent=2)))
    edge_case_bodies = [
        "",
        "[]",
        '{"data": []}',
        rows[0][1][:-9],
        '{"data": [5, null, {"year": 2020}]}',
    ]
    edge_case_bodies.append(
        json.dumps({"data": None, "meta": {"data_sources": sources}})
    )
    return rows + [
        (f"odd_{index}", text) for index, text in enumerate(edge_case_bodies)
    ]


def _generate_labour_force(rng: Random) -> list[tuple]:
    def make_row(area: int, month: int) -> tuple:
        rate = round(4 + 1.5 * (month % 29 > 22 - area) + rng.random() / 2, 1)
        day = date(2015 + month // 12, month % 12 + 1, rng.choice([1, 15]))
        day = _maybe_inject_edge_case(rng, day, [None], 0.01)
        measures = [100.0 + area, 100 - rate, rate, 50.0, 66.6, 63.3, rate]
        state = _maybe_inject_edge_case(
            rng, "North" if area % 2 else "south", [None, ""]
        )
        return (
            area,
            state,
            day,
            *[
                _maybe_inject_edge_case(rng, value, EDGE_CASE_FLOATS, 0.005)
                for value in measures
            ],
        )

    rows = [make_row(area, month) for month in range(108) for area in range(-1, 5)]
    rows += [make_row(0, rng.choice([40, 41, 107])) for _ in range(330)]
    rows += [
        make_row(7, 3),
        make_row(8, 3),
        make_row(8, 9),
        (9, "North", date(1066, 10, 14), *[1.0] * 7),
    ]
    return _assign_seq_and_shuffle(rng, rows)


def _generate_premise_lookup() -> list[tuple]:
    transitive_duplicates = [
        (100 + n, f"Shop {n // 2}", f"Lot {(n + 1) // 2}", None, "North", "A")
        for n in range(12)
    ]
    return [
        (1, "Ace  Mart", "Lot 1,\r\nHill Road", "Grocer", "North", "A"),
        (1, "Ace", None, None, "south", None),
        (2, " ace mart", "", "Grocer", "NORTH", "a"),
        (3, "Épicerie", "lot 1, hill road ", "", "south", "A"),
        (4, "épicerie", "", "Market", "south", "A"),
        (5, "Ace Mart", " ", "Market", None, "A"),
        (6, None, None, None, None, None),
        (7, "Ace\xa0Mart", None, "Market", "", ""),
        (None, "épicerie", "Lot 1, Hill Road", None, "south", "A"),
        *transitive_duplicates,
    ]


def _generate_table_specs() -> list[tuple]:
    def parse_columns(*definitions: str) -> list[dict]:
        return [
            dict(zip(("name", "field_type"), definition.split(":")))
            for definition in definitions
        ]

    default_columns = parse_columns("day:DATE", "code:INTEGER", "day_hour:STRING")
    specs = {
        "hourly": (default_columns, "TIME", "day", "HOUR"),
        "ranged": (default_columns, "INTEGER", "code", "+10"),
        "lower_type": (default_columns, "time", "day", "WEEK"),
        "lower_grain": (default_columns, "TIME", "day", "month"),
        "by_text": (default_columns, "TIME", "day_hour", "DAY"),
        "no_field": (default_columns, "TIME", None, "DAY"),
        "fraction": (default_columns, "INTEGER", "code", "1.5"),
        "negative": (default_columns, "INTEGER", "code", "-1"),
        "no_range": (default_columns, "INTEGER", "code", None),
    }
    unpartitioned = {
        **dict.fromkeys(("", "Upper", "../up", "my_template", "_9"), default_columns),
        "no_columns": [],
        "null_columns": None,
        "null_column": [None],
        "twice": parse_columns("a:STRING", "a:DATE"),
        "spaced": parse_columns("a b:STRING"),
        "lower_field_type": parse_columns("a:string"),
        "item_catalog": parse_columns("item_code:STRING"),
    }
    specs |= {
        name: (columns, None, None, None) for name, columns in unpartitioned.items()
    }
    return [(f"{name}_schema.json", *spec) for name, spec in specs.items()]


def write_edge_case_tables(data_dir: str, seed: int = 0) -> None:
    """Generate all raw tables and write them to the data directory."""
    rng = Random(seed)
    feed = _generate_price_feed(rng)
    source = {
        "name": "Daily service",
        "url": None,
        "date_collected": "2020-01-01",
        "notes": None,
    }
    watermarks = ["2024-03-10", "2023-01-01", "2024-13-01", "never", None]
    tables = {
        "price_feed": feed,
        "price_archive": _generate_price_archive(rng, feed),
        "item_lookup": [
            *[
                (code, "Rice", "1kg", "Dry", "Grain")
                for code in (99, 99, -1, None, 2**40)
            ],
            *[(100, text, None, text, f"Oil{text}") for text in EDGE_CASE_TEXTS],
            (0, None, None, None, None),
        ],
        "premise_lookup": _generate_premise_lookup(),
        "bond_records": _generate_bond_records(rng),
        "bond_responses": _generate_bond_responses(rng),
        "bond_sources": list(zip(BOND_DATASETS, ([source, source], None, []))),
        "fund_files": _generate_fund_files(rng),
        "labour_force": _generate_labour_force(rng),
        "market_areas": [
            *[(1, area, "North") for area in (-1, 0, 0, 1, 9, 77, None)],
            *[(market, 2, None) for market in (1, -2, 55, None)],
        ],
        "load_marks": [
            *[("price_history", watermark) for watermark in watermarks],
            *[
                (name, "2025-06-19")
                for name in (None, "", "Price_History", "price_history ")
            ],
        ],
        "table_specs": _generate_table_specs(),
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rows)
