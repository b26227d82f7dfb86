"""Generate a small feed of edge cases: ties, day boundaries, adversarial strings, malformed files.

All tickers, prices, error messages and corrupted text are synthetic test data.
"""

import datetime as dt
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from chainwright.schemas import NUMERIC_COLUMNS, RAW_SCHEMA
from tests.helpers import black_scholes_price, csv_text, make_quote

INSTANT = pa.timestamp("us", "UTC")
TEXT = pa.string()
NUMBER = pa.float64()
ID = pa.int64()
VENDOR_CONTRACT_FIELDS = {
    "contractsymbol": TEXT,
    "lasttradedate": INSTANT,
    **dict.fromkeys(["strike", "lastprice", "bid", "ask", "volume"], NUMBER),
    "openinterest": ID,
    "impliedvolatility": NUMBER,
    "contractsize": TEXT,
}
VENDOR_CONTRACT_LIST_TYPE = pa.list_(pa.struct(VENDOR_CONTRACT_FIELDS))
SCHEMAS = {
    "option_quotes": to_arrow_schema(RAW_SCHEMA),
    "landing_files": {
        "file_id": ID,
        "file_name": TEXT,
        "landed_at": INSTANT,
        "csv_text": TEXT,
    },
    "vendor_chains": {
        "response_id": ID,
        "fetch_id": ID,
        "expiration": TEXT,
        "calls": VENDOR_CONTRACT_LIST_TYPE,
        "puts": VENDOR_CONTRACT_LIST_TYPE,
    },
    "fetch_log": {
        "fetch_id": ID,
        "run_id": ID,
        "ticker": TEXT,
        "started_at": INSTANT,
        "finished_at": INSTANT,
        "succeeded": pa.bool_(),
        "error_message": TEXT,
    },
    "spot_ticks": {
        "tick_id": ID,
        "ticker": TEXT,
        "tick_time": INSTANT,
        "price": NUMBER,
    },
    "bill_rates": {"rate_date": pa.date32(), "rate_pct": NUMBER},
    "watchlist": {"ticker": TEXT, "added_on": pa.date32()},
}

TICKERS = ("ZQVX", "ZQVX", "zqvx", "AAA", "007", "O'B/=% \\", "")
EXPIRATIONS = ("2025-06-20", "2025-07-18", "2025-09-19")
DAYS = (16, 17, 18, 19, 20, 23, 24, 25, 26, 27, 30)
LANDING_DAY, VENDOR_DAY = 27, 30
TIMES_OF_DAY = (
    dt.time(0),
    dt.time(14),
    dt.time(16),
    dt.time(18, 0, 0, 1),
    dt.time(23, 59, 59, 999_999),
)

# Stale bid and ask used for one strike in most smiles, regardless of its theoretical price.
STALE_BID_ASK = (2.0, 2.1)

EDGE_CASE_NUMBERS = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -1.0,
    1e-5,
    0.013,
    7777.0,
)
EDGE_CASE_VALUES = {
    **dict.fromkeys(NUMERIC_COLUMNS, EDGE_CASE_NUMBERS),
    "contract_symbol": (
        None,
        "",
        " AAA ",
        "AAA1250718C00100000",
        "AAA250718C00100000\n",
        "é" * 3000,
    ),
    "expiration": (
        None,
        "",
        "2025-7-18",
        "2025-06-31",
        " 2025-07-18",
        "2025-07",
        "2125-07-18",
    ),
    "option_type": (None, "", "C", "PUT", " call", "put", "call"),
    "fetch_timestamp": (
        "NaT",
        "",
        "2025-06-18T14:00:00Z",
        "2025-06-18T14:00:00.0000009+00:00",
        "2025-06-18T24:00:00Z",
        "2025-06-31T14:00:00Z",
        "2025-06-18 14:00:00+00:00",
        "2025-06-18T14:00:00+01:00",
        "2025-06-18T14:00:00Z\n",
    ),
}
EDGE_CASE_CSV_FIELDS = (
    "N/A",
    '"1,204"',
    " 3.5 ",
    "1e999",
    "1d",
    "0x10",
    '""',
    '"2.5"',
    "+.5E1",
    "７",
    " ",
)
EDGE_CASE_SYMBOLS = (
    'a,"b"\\',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    " ",
    "#x",
    '"',
    "\\N",
    "\t",
)


def write_edge_case_feed(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    tables = {name: [] for name in SCHEMAS}
    for fetch in _generate_fetches(rng):
        chain = _generate_option_chain(rng, fetch)
        tables["fetch_log"] += [fetch] * rng.choice((0, 1, 1, 1, 1, 1, 1, 3))
        tables["spot_ticks"] += _generate_ticks(rng, fetch)
        if fetch["started_at"].day == VENDOR_DAY:
            tables["vendor_chains"] += _generate_vendor_responses(rng, fetch, chain)
        elif fetch["started_at"].day == LANDING_DAY or rng.random() < 0.02:
            tables["landing_files"].append(_generate_landing_csv(rng, chain))
        if fetch["succeeded"] and fetch["started_at"].day < LANDING_DAY:
            tables["option_quotes"] += rng.choice(
                [chain] * 9 + [chain * 2, chain[:5], []]
            )
    tables["option_quotes"] += [make_quote(ticker="ZQVX", bid=0.0)] * 3_000
    tables["landing_files"] = _generate_landing_files(rng, tables["landing_files"])
    rates = {17: 5.0, 18: None, 19: math.nan, 20: -0.5, 23: 9.0, 24: math.inf}
    tables["bill_rates"] = [
        {"rate_date": dt.date(2025, 6, day), "rate_pct": rate}
        for day, rate in rates.items()
    ]
    tables["watchlist"] = [
        {"ticker": t} for t in ("zqvx", "ZqVx", "AAA ", "007", "", None, "NONE")
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(output_dir, **tables)


def write_empty_feed(output_dir: Path) -> str:
    return write_tables(output_dir)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write every feed table as Parquet. Tables that are not provided are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_fetches(rng):
    start_times = [
        dt.datetime.combine(dt.date(2025, 6, d), t, dt.UTC)
        for d in DAYS
        for t in TIMES_OF_DAY
    ]
    fetch_ids = iter(rng.sample(range(-1_000, 1_000), len(start_times) * len(TICKERS)))
    for run_id, started_at in enumerate(start_times):
        failure_rate = rng.choice((0, 0.2, 0.2, 0.2, 0.4, 1))
        for ticker in rng.sample(TICKERS, 5):
            yield {
                "fetch_id": next(fetch_ids),
                "run_id": rng.choice((run_id, run_id, run_id, run_id + 1)),
                "ticker": ticker,
                "started_at": started_at,
                "finished_at": rng.choice(
                    (None, started_at + dt.timedelta(seconds=rng.random()))
                ),
                "succeeded": rng.random() >= failure_rate,
                "error_message": rng.choice(
                    (None, None, "", "Zeitüberschreitung", "<p>\n503")
                ),
            }


def _generate_option_chain(rng, fetch):
    started_at = fetch["started_at"]
    spot = rng.choice((100.0, 100.0, 97.5, 101.37))
    atm_volatility = rng.uniform(0.2, 0.4)
    skew = rng.uniform(-0.6, 0)
    rows = []
    for expiration in EXPIRATIONS:
        years = (
            max((dt.date.fromisoformat(expiration) - started_at.date()).days, 0.5) / 365
        )
        for strike in (80.0, 85.0, 90.0, 95.0, 100.0, 105.0, 110.0, 115.0, 120.0):
            for sign, option_type in ((1, "call"), (-1, "put")):
                volatility = (
                    atm_volatility
                    + skew * math.log(strike / spot)
                    + rng.gauss(0, 0.015)
                )
                price = black_scholes_price(sign, spot, strike, years, abs(volatility))
                if strike == 105.0 and rng.random() < 0.8:
                    bid, ask = STALE_BID_ASK
                else:
                    bid = price * 0.98
                    ask = price * 1.02 + rng.choice((0, 0.03))
                row = make_quote(
                    ticker=fetch["ticker"],
                    expiration=expiration,
                    option_type=option_type,
                    strike=strike,
                    spot_price=spot,
                    bid=round(bid, 2),
                    ask=round(ask, 2),
                    last_price=round(price * rng.uniform(0.9, 1.1), 2),
                    volume=rng.choice((None, 0.0, 40.0, 100.0, 101.0, 300.0)),
                    open_interest=rng.choice((10.0, 10.0, 20.0, 160.0)),
                    fetch_timestamp=started_at.isoformat(timespec="microseconds"),
                )
                rows += rng.choice(
                    [[row]] * 16
                    + [[], [_corrupt_row(rng, row)], [row, _corrupt_row(rng, row)]]
                )
    return rows


def _corrupt_row(rng, row):
    column = rng.choice(sorted(EDGE_CASE_VALUES))
    return row | {column: rng.choice(EDGE_CASE_VALUES[column])}


def _generate_ticks(rng, fetch):
    ages = rng.choices(
        (-1e-6, 0, 0, 30, 60, 60, 60.000001, 900, 901, 90_000), k=rng.randrange(3)
    )
    ticks = [
        {
            "tick_id": fetch["fetch_id"] * 10 + i,
            "ticker": fetch["ticker"],
            "tick_time": fetch["started_at"] - dt.timedelta(seconds=age),
            "price": rng.choice(
                (None, math.nan, math.inf, 0.0, *[rng.uniform(98, 102)] * 8)
            ),
        }
        for i, age in enumerate(ages)
    ]
    return [] if fetch["ticker"] == "007" else ticks * rng.choice((1, 1, 2))


def _generate_vendor_responses(rng, fetch, chain):
    def make_contract(row):
        age = dt.timedelta(
            seconds=rng.choice((-5, 3_600, 86_400, rng.uniform(0, 200_000)))
        )
        return {
            "contractsymbol": rng.choice(
                [row["contract_symbol"]] * 40 + list(EDGE_CASE_SYMBOLS)
            ),
            "lasttradedate": rng.choice((None, *[fetch["started_at"] - age] * 4)),
            **{name: row[name] for name in ("strike", "bid", "ask", "volume")},
            "lastprice": row["last_price"],
            "openinterest": rng.choice((None, 0, 10, 2**60 + 1)),
            "impliedvolatility": row["yf_implied_volatility"],
        }

    def make_contracts(option_type, expiration):
        key = (option_type, expiration)
        contracts = [
            make_contract(row)
            for row in chain
            if (row["option_type"], row["expiration"]) == key
        ]
        return rng.choice(
            [contracts] * 5 + [None, [], [None, {}, *contracts, *contracts]]
        )

    responses = [
        {
            "response_id": fetch["fetch_id"] * 10 + i,
            "fetch_id": fetch["fetch_id"],
            "expiration": rng.choice(
                [expiration] * 9 + ["2025-6-30", *EDGE_CASE_VALUES["expiration"]]
            ),
            "calls": make_contracts("call", expiration),
            "puts": make_contracts("put", expiration),
        }
        for i, expiration in enumerate(EXPIRATIONS)
    ]
    return responses + responses[-1:]


def _generate_landing_csv(rng, chain):
    columns = list(RAW_SCHEMA.names) + rng.choice(
        ([], [], ["remark"], ["remark", "", "remark"])
    )
    if rng.random() < 0.4:
        rng.shuffle(columns)
    rows = [
        row
        | {"remark": rng.choice(("", '"late, ""indicative"""', "revisé"))}
        | (
            {rng.choice(NUMERIC_COLUMNS): rng.choice(EDGE_CASE_CSV_FIELDS)}
            if rng.random() < 0.1
            else {}
        )
        for row in chain
    ]
    text = csv_text(rows, columns, rng.choice(("\n", "\r\n", "\n\r\n")))
    return rng.choice(
        (text, text, "\ufeff" + text, "\n" + text * 2, text[:-40], text + "a,b\n")
    )


def _generate_landing_files(rng, csv_texts):
    valid_csv = csv_text([make_quote(fetch_timestamp="2025-06-26T23:59:59.999999Z")])
    csv_texts += [
        "",
        "\ufeff\r\n\n",
        csv_text([]),
        "<html>\n<body>Try again, later</body>",
        valid_csv.replace("ask,", "Ask,"),
        valid_csv.replace("ticker", '"ticker"'),
        csv_text([make_quote()], [*RAW_SCHEMA.names, "bid"]),
    ]
    files = [("AAA_options_raw.csv", text) for text in csv_texts + csv_texts[::5]]
    files += [
        (name, valid_csv) for name in ("a_OPTIONS_RAW.CSV", "A_options_raw.csv.tmp", "")
    ]
    files += [
        (f"{stem}_options_raw.csv", valid_csv) for stem in ("", "../é*", "x" * 400)
    ]
    hours = (13, 17, 17, 20)
    return [
        {
            "file_id": file_id,
            "file_name": name,
            "landed_at": dt.datetime(
                2025, 6, LANDING_DAY, rng.choice(hours), tzinfo=dt.UTC
            ),
            "csv_text": text,
        }
        for file_id, (name, text) in enumerate(files, start=-3)
    ]
