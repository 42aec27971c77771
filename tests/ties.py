"""Small synthetic tables with low-cardinality columns to exercise ties and boundary cases."""

import random
import unicodedata
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from shelftrack.schemas import INPUT_TABLES
from tests.support import at, day

# The last two sort differently by code point and by UTF-16 code unit.
_WORDS = [
    *["Ốp", "ỐP", "op", unicodedata.normalize("NFD", "Ốp"), "Đen", "abc", "xyz", "5g"],
    *["mi", "Gaming", "note", "(hp)", "find x", "tab\u0301", "dell_", "😀", "\uffee"],
]
_VALUES_BY_COLUMN = {
    "price": [
        None,
        0,
        -9,
        1,
        9,
        10,
        11,
        90,
        99,
        100,
        100,
        110,
        111,
        121,
        500,
        501,
        2**31,
    ],
    "sold_count": [None, 0, -1, 1, 2, 5, 9, 50],
    "review_count": [None, 0, -1, 1, 2, 3],
    "review_score": [None, *map(Decimal, ["0", "0.01", "5.11", "5.12", "9.99"])],
    "brand": [None, None, "Unknown", "Unknown", "Unknown", "Unknown", "", "A"],
    "category": [None, "x", "x", "y"],
    "original_price": [None, 0, 100, 200],
    "discount_rate": [None, -11, -10, 0, 9, 10],
    "shop_name": [None, "", "a", "b", *_WORDS[-2:]],
    "shop_location": [None, "", "here"],
    "shipping_fee_est": [None, 0, 1],
    "stock_status": [None, "", "Hết hàng", "Hết hàng", "x"],
    "rating_count_1s": [None, 1],
    "rating_count_5s": [None, 4],
    "est_monthly_revenue": [None, 0, -5, 5, 5],
    "crawled_at": [None, at(40, -1), at(40), at(47), at(47, 86399)],
    "search_query": ["a", "A", ""],
    "page_id": range(60),
    "page": [0, 1, 2, 2**31 - 1],
    "pos": [-5, 0, 1, 39],
    "period_type": ["Normal", "normal", "Flash"],
    "fetched_at": [at(50)],
    "landed_at": [at(50)],
}


def write_tables_with_ties(sample_dir: str, output_dir: str) -> None:
    """Generate catalog, price history, listing and sale period tables; copy other sample tables."""
    rng = random.Random(1)
    names = sorted({" ".join(rng.sample(_WORDS, rng.randint(0, 6))) for _ in range(90)})
    products = [
        {"name": name, "source": source}
        for name in names
        for source in ("api", "web", "app")
    ]
    run_days = rng.sample(range(-10, 48), 48)
    snapshots = [
        {**product, "crawl_date": day(n)} for product in products[::4] for n in run_days
    ]
    listings = [
        {
            **rng.choice(products),
            "crawl_date": day(rng.choice([44, 46, 47, 48, 50])),
            "product_url": rng.choice([None, "", f"/{rng.randrange(4000)}"]),
            "review_score": rng.choice([None, 0.0, 0.004, 2.675, 4.495, 9.995]),
        }
        for _ in range(2500)
    ]
    start_days = [-3990, *rng.sample(range(-20, 60), 14)]
    periods = [
        {
            "period_name": str(start),
            "start_date": day(start),
            "end_date": day(start + length),
        }
        for start, length in zip(start_days, [4000, -1, 0, 3, 20] * 3)
    ]
    rows_by_table = {
        "all_products": rng.sample(products, len(products) * 3 // 4),
        "price_history": rng.sample(snapshots, len(snapshots) * 4 // 5),
        "listings": listings,
        "sale_periods": periods,
    }
    for name in INPUT_TABLES:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        if name in rows_by_table:
            rows = [
                {
                    column: rng.choice(values)
                    for column, values in _VALUES_BY_COLUMN.items()
                }
                | {table.column_names[0]: row_id, **row}
                for row_id, row in enumerate(rows_by_table[name], -20)
            ]
            table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(table, f"{output_dir}/{name}.parquet")
