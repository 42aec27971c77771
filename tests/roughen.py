"""Inject dirty data into the sample tables. All values here are synthetic."""

import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from shelftrack.schemas import INPUT_TABLES

_EDGE_CASE_VALUES = {
    "price": [None, 0, -5, 1, 2**31, 10**12],
    "original_price": [None, 0, -1000, 2**31],
    "sold_count": [None, 0, -3, 1000, 1001],
    "review_count": [None, 0, -1],
    "est_monthly_revenue": [None, 0, -7],
    "discount_rate": [None, -1, -10, 100],
    "shipping_fee_est": [None, 0, -(2**31) - 1],
    "brand": [None, "", "apple"],
    "category": [None, ""],
    "shop_name": [None, "", " "],
    "shop_location": [None, ""],
    "stock_status": [None, "", "Hết hàng", "hết hàng"],
    "crawled_at": [None],
    "status": [None, 399, 400],
    "body": [None, "", '{"data": []}', '{"data": [{}]} and more'],
    "html": [None, ""],
    "name_raw": [None, "", "....", "\u3000... \u00a0", "m...i"],
    "price_raw": [None, "+5", "9" * 19, "1 2\u2003₫"],
    "sold_raw": [None, ".", "k", "5.k", "9" * 25],
    "price_number": [None, -1.9, 1e19, float("nan"), float("inf")],
    "sold_number": [None, -0.5, float("nan")],
    "keyword": [None, ""],
    "product_type": [None],
}
_EDGE_CASE_VALUES_BY_TABLE = {
    "listings": {
        "name": [None, ""],
        "product_url": [None, ""],
        "source": ["app"],
        "review_score": [
            None,
            float("nan"),
            float("inf"),
            1.005,
            4.495,
            9.994,
            9.995,
            -0.004,
        ],
    },
    "all_products": {
        "review_score": [None, Decimal("0.01"), Decimal("9.99"), Decimal("-1.00")]
    },
    "price_history": {"review_score": [None]},
}
_HOT_KEYS = {
    "listings": {"name": "Hot title", "search_query": "hot term", "page_id": 0},
    "all_products": {"shop_name": "Hot shop", "price": 99_000},
}
_TABLES_WITH_DUPLICATES = ("api_pages", "search_pages", "product_pages", "listings")


def write_dirty_copy(source_dir: str, target_dir: str) -> None:
    """Copy all input tables in random row order, adding edge cases, hot keys and duplicates."""
    for table_name in INPUT_TABLES:
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        edge_cases = _EDGE_CASE_VALUES | _EDGE_CASE_VALUES_BY_TABLE.get(table_name, {})
        rows = table.to_pylist()
        for row in rows:
            # Seed on the first column so that duplicate rows get identical changes.
            rng = random.Random(f"{table_name} {row[table.column_names[0]]}")
            for column in row:
                if column in edge_cases and rng.random() < 0.03:
                    row[column] = rng.choice(edge_cases[column])
            for column, value in _HOT_KEYS.get(table_name, {}).items():
                if rng.random() < 1 / 3:
                    row[column] = value
        rng = random.Random(table_name)
        if table_name in _TABLES_WITH_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 20)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            f"{target_dir}/{table_name}.parquet",
        )
