"""Small random edge-case tables that satisfy only the schema constraints. All values are synthetic.

Values are sampled from short lists so that ties, duplicates, nulls and boundary cases are common. Numbers are
exactly representable in binary, so sums do not depend on the order of addition.
"""

import csv
import io
import math
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fundtrail.schema import HEADERS, NUMBER_HEADERS
from fundtrail.sources.tables import TABLE_SCHEMAS, table_path

CODES = [
    "ALLBND",
    "allbnd",
    "007",
    "A/B=1",
    "Ünï",
    "\U0001d400",
    "\uff21",
    "",
    "P1",
    "P2",
    "P3",
    "P4",
]
TICKERS = [None, None, "-", "", "t1", "P1", "P2", "007", *(f"T{n}" for n in range(14))]
NAMES = [
    None,
    "",
    "-",
    "NA",
    "USD CASH",
    "Valdorra 5% 2030",
    "VALDORRA 5% 2030 ",
    "2030 valdorra, 5",
    "CÔTE 7_5",
    "côte 7_5 b",
    'a "b", c\\',
    "two\nlines\r\n",
    "\U0001d400 one",
    "\uff21 one",
    "#!",
    "one two three four",
]
LOCATIONS = [None, "-", " - ", "", "Norland", "NORLAND ", "Côte", "CÔTE", "Sudia"]
SECTORS = [None, "-", "Sovereign", "Sovereign", "Energy"]
MATURITIES = [
    None,
    "Perpetual",
    "Feb 30, 2031",
    "jan 05, 2030",
    "Jan 5, 2030",
    "2030-1-05",
    "2030-01-05 ",
    "Foo 05, 2030",
    "Jan 05, 2030",
    "2030-01-05",
    "2030-01-05",
    "Feb 29, 2032",
    "2025-09-01",
    "Dec 31, 2040",
    "1999-12-31",
]
WEIGHTS = [None, -2.5, 0.25, 0.25, 1.0, 4.0, 12.5, 25.0, 30.0]
YIELDS = [None, math.inf, -1.0, 4.0, 4.0, 4.25, 4.5, 5.0, 5.5]
PRICES = [None, 0.0, -1.0, math.inf, 50.0, 100.0, 100.0, 101.0, 102.0, 102.5, 200.0]
AMOUNTS = [None, 0.0, -8.0, 16.0, 16.0, 1000.5]
NUMBER_TEXTS = [
    "",
    "-",
    "NaN",
    "NAN",
    "0",
    "-0.00",
    "0,000",
    "1",
    "1",
    "2.5",
    " 3. ",
    ".25",
    "2E1",
    "+Inf",
    "1,250.00",
    "1,5",
    "5%",
    "1d",
    "0x1p3",
    "1\n",
    "\t1",
    "\u0661",
]
FIRST_DAY = date(2025, 8, 25)
LAST_DAY = date(2025, 10, 7)


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the input tables to `folder` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            table_path(str(folder), name),
        )
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table."""
    rng = Random(seed)
    choice = rng.choice
    dates = [
        date(2025, 6, 30),
        *(FIRST_DAY + timedelta(n) for n in range((LAST_DAY - FIRST_DAY).days)),
    ]
    request_codes = [*CODES, "UNSEEN"]
    search_terms = [
        None,
        "",
        "%",
        "_",
        "côte",
        "CÔTE",
        "valdorra",
        "5%30",
        "o_l",
        "\\",
        '"b"',
        "7_5",
        "_ one",
        "[a-z]",
    ]
    edits = [
        (
            n,
            choice(request_codes),
            choice([None, "Fund"]),
            "u",
            choice([1, 2]),
            _random_timestamp(rng),
        )
        for n in range(14)
    ]
    return {
        "funds": [
            (code, choice([None, "Fund", ' "x",\n']), "u", choice([1, 1, 1, 0, 2]))
            for code in CODES[:-2]
        ]
        + [("FAR", None, "u", 2**31 - 1)],
        "fund_edits": edits + edits[:3],
        "holdings": _random_holdings(rng, dates),
        "holdings_files": _random_files(rng),
        "raw_records": _random_raw_records(rng),
        "run_requests": [
            (
                n,
                _random_timestamp(rng),
                choice([None, [], *[rng.choices([*request_codes, None], k=4)] * 4]),
            )
            for n in range(40)
        ],
        "holdings_requests": [
            (
                n,
                choice(request_codes),
                choice([None, choice(dates)]),
                choice([None, 0, 1, 4, -1, -(2**31), 2**31 - 1]),
            )
            for n in range(80)
        ],
        "compare_requests": [
            (n, choice(request_codes), choice(dates[:6]), choice(dates[:6]))
            for n in range(80)
        ],
        "bond_lookups": [
            (
                n,
                choice([None, None, "", "T1", "-"]),
                choice(search_terms),
                choice([None, None, "", "ALLBND"]),
            )
            for n in range(40)
        ],
    }


def _random_timestamp(rng: Random) -> datetime:
    start = datetime(2025, 10, 5, 22, tzinfo=timezone.utc)
    return start + timedelta(
        hours=rng.randrange(40), microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _random_holdings(rng: Random, dates: list[date]) -> list[tuple]:
    choice = rng.choice
    positions = [
        (
            choice(TICKERS),
            choice(NAMES),
            choice(LOCATIONS),
            choice(SECTORS),
            choice(MATURITIES),
        )
        for _ in range(40)
    ]
    rows = []
    for code in CODES:
        portfolio, snapshot = (
            rng.sample(positions[: choice([12, 40])], choice([2, 8, 12])),
            [],
        )
        portfolio += [
            (None, "USD CASH", choice(LOCATIONS), None, None)
            for _ in range(choice([0, 3, 3, 24]))
        ]
        for day in dates[: choice([20, len(dates), len(dates), len(dates)])]:
            if rng.random() < 0.2:
                continue
            if not snapshot or rng.random() < 0.8:
                daily_positions = [
                    position for position in portfolio if rng.random() < 0.85
                ] + rng.sample(positions, 1)
                snapshot = [
                    (*position, *_random_numeric_values(rng))
                    for position in daily_positions
                ]
            created_at = datetime.combine(
                day + timedelta(choice([0, 0, 0, 0, 9])),
                time(choice([0, 23])),
                timezone.utc,
            )
            rows += [(code, day, *row, created_at) for row in snapshot]
    return [
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(-50, 10**6), len(rows)), rows)
    ]


def _random_numeric_values(rng: Random) -> tuple:
    weight = rng.choice([math.inf, -math.inf] if rng.random() < 0.004 else WEIGHTS)
    return weight, rng.choice(YIELDS), *rng.choices(AMOUNTS, k=3), rng.choice(PRICES)


def _random_field(rng: Random, header: str) -> str:
    values = (
        NUMBER_TEXTS
        if header in NUMBER_HEADERS.values()
        else TICKERS if header == "Ticker" else NAMES
    )
    return rng.choice(values) or ""


def _random_files(rng: Random) -> list[tuple]:
    dates = [None, date(2025, 9, 1), *[date(2025, 10, 6), date(2025, 10, 7)] * 3]
    files = [
        (
            n,
            rng.choice([*CODES, "FAR"]),
            rng.choice(dates),
            _random_timestamp(rng),
            _random_file_body(rng),
        )
        for n in range(160)
    ]
    return files + files[:20]


def _random_file_body(rng: Random) -> str | None:
    header = rng.choices([*HEADERS.values(), "Other", ""], k=rng.randrange(8))
    header += rng.choice([[], *[["Name", "Weight (%)", "Ticker"]] * 6])
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n", "\r"])
    writer = csv.writer(
        buffer,
        lineterminator=line_ending,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    buffer.write(rng.choice(["", "\N{BYTE ORDER MARK}", f" \t{line_ending}"]))
    writer.writerows([["Made-up fund", "as of\ntoday"], header])
    for _ in range(rng.randrange(9)):
        writer.writerow(
            [_random_field(rng, name) for name in header[: rng.choice([2, 99, 99, 99])]]
        )
    suffixes = [
        "",
        "",
        "",
        "",
        "",
        " ",
        "\xa0",
        'x"y',
        '"a"b""c,1,"T1"x',
        '"open',
        '"open""',
        "," * 20,
    ]
    body = buffer.getvalue() + rng.choice(suffixes)
    return rng.choice([None, "", body[: rng.randrange(len(body))], *[body] * 12])


def _random_raw_records(rng: Random) -> list[tuple]:
    rows = []
    for code in CODES:
        present_headers = [
            header
            for header in HEADERS.values()
            if rng.random() < 0.8 or code == CODES[0]
        ]
        for row_index in rng.sample(
            range(-3, 5000), 1400 if code == CODES[0] else rng.randrange(1, 12)
        ):
            fields = [
                (
                    _random_field(rng, h)
                    if h in present_headers and rng.random() < 0.95
                    else None
                )
                for h in HEADERS.values()
            ]
            rows.append((code, date(2025, 6, 2), row_index, *fields))
    return rows
