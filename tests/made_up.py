"""Synthetic test datasets: one with deliberate data quality issues and one with no price rows."""

import datetime as dt
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pricepanel.sources.schemas import PRICE_FILE_HEADER
from pricepanel.sources.tables import TABLE_SCHEMAS
from tests.helpers import INF, NAN

LAST_DATE = dt.date(2024, 12, 20)

# Synthetic price files, each deliberately malformed as its name indicates.
PRICE_FILES = {
    "coin_Bitcoin.csv": (
        f"{PRICE_FILE_HEADER}\n"
        "1,Bitcoin,BTC,2021-01-30 23:59:59,112,100,100,110,5,9e3\n"
        "2,Bitcoin,BTC,2021-01-31,110,88,110,99,NaN,8e3\n"
        "4,Bitcoin,BTC,2021-01-31,110,88,110,98,7,8e3\n"
        ",Bitcoin,BTC,2021-01-31,110,88,110,97,7,8e3\n"
        "3,Bitcoin,BTC,2021-02-01,100,0,99,NaN,6,8e3\n"
    ),
    "coin_Windows #1 +50%.csv": (
        f"\r\n  \r\n{PRICE_FILE_HEADER.lower()}\r\n"
        '2,"Wrapped, Über", W ,2021-01-31,2,1,1,0,1,1\r\n'
        "\r\n"
        "3,W,W,2021-02-01,2,1,1,3,1,1\r\n"
        "1,W,W,2021-01-30,2,1,1,1.5,1,1"
    ),
    "coin_Badcoin_lines.csv": (
        f"{PRICE_FILE_HEADER}\n"
        "1,B,B,03/01/2021,2,1,1,1,1,1\n"
        "2,B,B,2023-02-30,2,1,1,1,1,1\n"
        "3,B,B,2021,2,1,1,1,1,1\n"
        '4,B,B,2021-01-04,2,1,1,"1,001.50",1,1\n'
        "\n"
        "5,B,B,2021-01-05,$3,n/a,1d,4,-,\n"
        f"{PRICE_FILE_HEADER}\n"
        "# error: request timed out\n"
        ",,,,,,,,,\n"
        "6,,B,2021-01-06,2,1,1,5\n"
        "7,B,B,2021-01-07,2,1,1,6,1,1,revised\n"
        "7,B,B,2021-01-07,2,1,1,6,1,1,revised\n"
    ),
    "coin_Reordered.csv": (
        'Adj Close, Close ,,Date,"Name, long",Open,High,Low,close,SNo,Volume,Market-Cap\n'
        "9,1.5,x,2021-03-01,R,1,2,0.5,7,1,10,100\n"
    ),
    "coin_{Glob}[1]*+.csv": f"{PRICE_FILE_HEADER}\n1,G,G,2021-01-01,1,1,1,1,1,1\n",
    "coin_HeaderOnly.csv": PRICE_FILE_HEADER,
    "coin_Blank.csv": "\n\n",
    "coin_ZeroBytes.csv": "",
    "coin_bitcoin.csv": f"{PRICE_FILE_HEADER}\n1,Unlisted,U,2021-01-01,1,1,1,1,1,1\n",
    "notes.txt": "Not a price file.\n",
}
UNLISTED_FILES = ["coin_bitcoin.csv", "notes.txt"]
MISSING_FILES = [
    "coin_Missing.csv",
    "coin_Bitcoin.csv ",
    "./coin_Bitcoin.csv",
    "",
    "x" * 1000,
    "*",
]
# File names that Spark's built-in readers skip or fail on, and many files not in the manifest.
EDGE_CASE_FILE_NAMES = ["_x.csv", ".x.csv", "coin_X:Y.csv"]
UNRELATED_FILES = {f"coin_Stray{n}.csv": "a,b\n1,2" for n in range(1500)} | {
    "zz.csv.gz": "not gzip"
}

MANIFEST = [
    *(name for name in PRICE_FILES if name not in UNLISTED_FILES),
    *MISSING_FILES,
    "coin_Bitcoin.csv",
]


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to `data_dir` as Parquet; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _generate_closes(rng: np.random.Generator) -> dict[str, np.ndarray]:
    market_returns = rng.normal(0, 0.04, 800)

    def random_walk(days, beta, noise_std):
        return 50 * np.exp(
            np.cumsum(beta * market_returns[-days:] + rng.normal(0, noise_std, days))
        )

    with_outliers = random_walk(500, 0.3, 0.01)
    with_non_finite = random_walk(200, 1, 0.1)
    with_outliers[[40, 41, 150, 300, 320]] = [0, 0, 1e9, -3, 1e-4]
    with_non_finite[[20, 190]] = [INF, NAN]
    return {
        "Bitcoin": random_walk(800, 1, 0),
        "bitcoin": random_walk(300, 1, 0.005),
        "Bitcoin ": random_walk(250, 1, 0.012),
        "Über🚀": random_walk(780, 0.5, 0.06),
        "Über～": random_walk(150, -1, 0.02),
        "": random_walk(70, 0, 0.15),
        "Glitchy": with_outliers,
        "Spoilt": with_non_finite,
        "Pegged": np.ones(400),
        "Halted": np.concatenate([random_walk(100, 1, 0.05), np.full(150, 7.0)]),
        "Compounding": 1.001 ** np.arange(240),
        "Pair": np.array([0.004, 0.003]),
        "Single": np.array([2.0]),
    }


def make_faulty_deliveries(seed: int = 7) -> list[dict]:
    """Generate shuffled raw bars with gaps, nulls, NaN, corrections, late rows and duplicates."""
    rng = np.random.default_rng(seed)
    raw_bars = []
    for asset, closes in _generate_closes(rng).items():
        for days_ago, close in enumerate(closes[::-1].tolist()):
            skip_faults = asset in (
                "Pegged",
                "Compounding",
                "Glitchy",
                "Spoilt",
                "Pair",
                "Single",
            )
            for revision in range(
                1 if skip_faults else rng.choice(4, p=[0.03, 0.87, 0.07, 0.03])
            ):
                date = LAST_DATE - dt.timedelta(days=days_ago)
                delay = dt.timedelta(days=int(rng.choice([1, 1, 1, 1, 2, 9, 400])))
                row = {
                    "asset": asset,
                    "sno": float(days_ago),
                    "name": asset or None,
                    "symbol": f"S{revision}",
                    "date": date,
                    "high": close * rng.uniform(0.99, 1.1),
                    "low": close * rng.uniform(0.9, 1.01),
                    "open": close * rng.uniform(0.8, 1.27),
                    "close": close * (1 + revision / 500),
                    "volume": rng.uniform(0, 1e6),
                    "marketcap": rng.uniform(0, 1e9),
                    "loaded_at": dt.datetime.combine(date + delay, dt.time()),
                }
                if not skip_faults and rng.random() < 0.1:
                    column = rng.choice(["high", "low", "open", "volume", "marketcap"])
                    row[column] = rng.choice([None, NAN, INF, 0.0, -1.0])
                if not skip_faults and rng.random() < 0.01:
                    row[rng.choice(["date", "close"])] = None
                raw_bars.append(row)
    for row, load_seq in zip(raw_bars, rng.permutation(len(raw_bars)).tolist()):
        row["load_seq"] = 3 * load_seq
    raw_bars += raw_bars[::50]
    rng.shuffle(raw_bars)
    return raw_bars


def write_faulty_tables(data_dir: Path) -> str:
    raw_bars = make_faulty_deliveries()
    usable_bars = [row for row in raw_bars if row["date"] and row["close"]]
    updates = [
        {
            **row,
            "load_seq": index,
            "date": row["date"] + dt.timedelta(days=index % 3 * 20),
        }
        for index, row in enumerate(usable_bars[:90])
    ]
    updates += [
        {**row, "load_seq": 100 + row["load_seq"], "asset": "New"}
        for row in updates[:9]
    ]
    date_formats = [
        "{}",
        " {} ",
        "{} 23:59:59",
        "{}T00:00:00",
        "01/03/2024",
        "2024-02-30",
        "",
    ]
    number_formats = ["{}", " {:e} ", "{:+.1f}", "${}", "NaN", "1,001.50", "-", "{}"]
    exports = [
        {
            "asset": (
                None if index % 17 == 0 else row["asset"] + "x" * (index % 13 == 0)
            ),
            "date": date_formats[index % 7].format(row["date"]),
            "open": None,
            "close": number_formats[index % 8].format(row["close"]),
            "volume": "n/a",
            "adj_close": " 1.0",
        }
        for index, row in enumerate(usable_bars[:300] + usable_bars[:99])
    ]
    return write_tables(
        data_dir,
        price_bars=raw_bars,
        bar_updates=updates,
        export_bars=exports,
        price_files=[
            {"file_name": name, "content": text} for name, text in PRICE_FILES.items()
        ],
        file_manifest=[{"file_name": name} for name in MANIFEST],
    )


def write_empty_tables(data_dir: Path) -> str:
    """Write a dataset with no bars and a single zero-byte file listed in the manifest."""
    manifest_row = {"file_name": "coin_ZeroBytes.csv"}
    return write_tables(
        data_dir,
        price_files=[{**manifest_row, "content": ""}],
        file_manifest=[manifest_row],
    )
