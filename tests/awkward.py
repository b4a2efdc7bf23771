"""Small raw tables sampled from pools of edge-case values. All data, including the corrupted text, is synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.plans import tables
from starmart.sources.records import RECORDS

COLUMNS = {
    spec.name: spec.columns for spec in (*tables.ALL_SOURCES, *tables.FEEDS, RECORDS)
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(14,2)": pa.decimal128(14, 2),
    "timestamp_ntz": pa.timestamp("us"),
}
_SIZES = {
    "raw_orders": 90,
    "raw_order_items": 260,
    "raw_payments": 130,
    "raw_geolocation": 150,
    "order_updates": 160,
}


def _ids(prefix: str, count: int) -> list:
    edge_cases = [
        None,
        "",
        " ",
        f" {prefix}1",
        f"{prefix}2\u2003",
        prefix.upper() + "1",
        f"{prefix}\uffee",
        f"{prefix}😀",
    ]
    return [f"{prefix}{i}" for i in range(count)] * 2 + edge_cases


_DAYS = [
    "2017-01-01",
    "2017-09-30",
    "2017-10-14",
    "2017-10-15",
    "2017-11-02",
    "2017-12-31",
    "2018-01-01",
    "2018-08-09",
]
_GOOD_TIMES = [
    f"{day} {time}"
    for day in _DAYS
    for time in ("00:00:00", "00:30:00", "12:00:01", "23:59:59")
]
_BAD_TIMES = [
    "",
    " ",
    "soon",
    "2017-02-30 10:00:00",
    "2017-10-15",
    " 2017-10-15 00:30:00",
    "2017-10-15T00:30:00",
]
_TIMES = (
    _GOOD_TIMES
    + _BAD_TIMES
    + ["2017-10-15 00:30:00\n", "2018-12-20 08:00:00"]
    + [None] * 6
)
_AMOUNTS = [
    None,
    *map(
        Decimal,
        ["0.00", "-5.00", "5.00", "10.00", "10.00", "19.99", "0.01", "250000.75"],
    ),
]
_SPELLINGS = ["SÃO  joão", " são  joão\t", "sa\u0303o joa\u0303o"]
_CITIES = [None, "", " ", "d'ora-mirim 2o", *_SPELLINGS, 'a,"b"\r\nc', "x" * 120]
_VALUE_POOLS = {
    "order_id": _ids("o", 50),
    "customer_id": _ids("c", 25),
    "customer_unique_id": _ids("u", 40),
    "seller_id": _ids("s", 8),
    "product_id": _ids("p", 14),
    "review_id": _ids("r", 40),
    "zip_code_prefix": [
        None,
        "",
        " ",
        "01001",
        "01001",
        " 01001\xa0",
        "20040",
        "99999",
        "13023 (by the market hall)",
    ],
    "city": _CITIES,
    "state": [None, "", "vu", "VU", " tu", "ke"],
    "product_category_name": [
        None,
        "",
        "unknown",
        "lune_e_3d",
        " LUNE_E_3D",
        "méfima",
        "tasa da",
        "bora",
    ],
    "english": [None, "Toys", "toys", " garden"],
    "order_status": [
        None,
        "canceled",
        "Canceled",
        "canceled ",
        "delivered",
        "delivered",
        "shipped",
        "",
    ],
    "payment_type": [
        None,
        "",
        " ",
        "unknown",
        "credit_card",
        " CREDIT_CARD",
        "voucher",
        "e-wallet",
    ],
    "review_score": [None, 0, 1, 2, 3, 4, 5, 6],
    "title": [
        None,
        "",
        " ",
        '"',
        '""',
        "\\",
        '\\"',
        "#1",
        "\r",
        "\n",
        "a\r\nb",
        " padded ",
        "\ufeffx",
        "😀,",
    ],
    "message": [None, "NA", "null", 'say "no", twice\n' * 2000],
    "lat": [None, float("nan"), 0.0, -23.5, -23.25, -22.0, 23.5, 90.0, 91.0],
    "lng": [None, float("nan"), 0.0, -46.5, -46.125, -43.0, -180.0, 200.0],
}

LANDED_FILES = {
    "items_a.csv": [
        "\ufeffOrder Id,order-item-id,PRICE,freight_value,price, seller_id ",
        "o1,1,10.5,0,9,s1",
        'o2,2,"1,5",0,9,s1',
        "",
        '"o""3","-3",-0.25,NA,x," s\n2 "',
        "o4,1.0,1,1,1,s1",
        "o5,1,1.234,1,1,s1",
        "o6,1, 1,1,1,s1",
        "o7",
        "o8,1,1,1,1,s1,",
        ",,,,,",
    ],
    "items_b.csv": [
        "",
        "product_id,shipping_limit_date",
        '"NA",n/a',
        "p1, NA",
        '"",""""',
    ],
    "items_c.CSV": ["order_id", "o1"],
    "old/items_a.csv": ["order_id", "o1"],
    "customers_b.csv": [
        "customer_city,customer_id",
        "first,c1",
        "blank, ",
        "none,NULL",
        "too,many,fields",
        "x,C1",
    ],
    "customers_a.csv": [
        "\ufeff",
        '"Customer Id",customer_state',
        " c1\t",
        "c2,VU",
        "c2,TU",
    ],
    "numbers.csv": [
        "a,b,c,d,e,",
        "+1,.5,1e-3,1e, \t7 ,",
        "-2,2.,3,4,,",
        "3,NaN,-1.5E+2,.,8,",
    ]
    + ["1,1,1,1,1,"] * 4,
    "sellers_a.csv": ["seller_id,merchant_id,Seller City,seller_note"],
    "payments_a.csv": [""],
}


def generate_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table, duplicating 10% of them."""
    rng = random.Random(seed)

    def generate_value(name: str, dtype: str, row_index: int):
        if name == "update_id":
            return row_index
        if dtype == "timestamp_ntz":
            return datetime(2017, 10, 15) + timedelta(
                seconds=rng.choice([-1.5, 0, 0.25, 1800, 3600.5, 3601, 9e5])
            )
        pool = next(
            (pool for suffix, pool in _VALUE_POOLS.items() if name.endswith(suffix)),
            None,
        )
        return rng.choice(
            pool
            or {"string": _TIMES, "int": [None, 0, 1, 1, 2, 3, 900]}.get(
                dtype, _AMOUNTS
            )
        )

    rows_by_table = {}
    for table, columns in COLUMNS.items():
        rows = [
            tuple(generate_value(*column, i) for column in columns.items())
            for i in range(_SIZES.get(table, 60))
        ]
        rows_by_table[table] = rows + rng.sample(rows, len(rows) // 10)
    rows_by_table["raw_sellers"] = rows_by_table["raw_sellers"][:12]
    rows_by_table["landing_records"] = [
        (name, 10 * i, text)
        for name, texts in LANDED_FILES.items()
        for i, text in enumerate(texts, 1)
    ]
    return {table: rng.sample(rows, len(rows)) for table, rows in rows_by_table.items()}


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all tables as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table, columns in COLUMNS.items():
        schema = pa.schema(
            [(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()]
        )
        records = [dict(zip(columns, row)) for row in rows_by_table.get(table, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{table}.parquet"
        )
    return str(data_dir)
