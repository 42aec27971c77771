"""Check the field paths and types of JSON feed items against a recursive reference implementation."""

import json
import random
from collections import Counter, defaultdict

from shelftrack.reports.field_drift import api_field_drift, count_item_shapes
from tests.support import assert_rows_equal, day, table, collect_sorted_tuples

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
KEYS = ["a", "A", "a.a", "a[]", "", "giá 1", '":"', "\\", "🙂\n"]
SCALARS = [
    None,
    True,
    False,
    0,
    -1.5e-30,
    10**45,
    "",
    "12",
    '\\":',
    "{[",
    "null",
    "x" * 20_000,
]


def iter_field_types(value, path):
    if isinstance(value, dict):
        children = [
            (key if path is None else f"{path}.{key}", item)
            for key, item in value.items()
        ]
    else:
        children = (
            [(f"{path}[]", item) for item in value] if isinstance(value, list) else []
        )
    for child_path, child in children:
        yield child_path, JSON_TYPE_NAMES.get(type(child), "number")
        yield from iter_field_types(child, child_path)


def compute_expected_drift(pages):
    schemas_by_date = defaultdict(list)
    for page in pages:
        for item in json.loads(page["body"])["data"]:
            if isinstance(item, dict):
                schemas_by_date[page["crawl_date"]].append(
                    set(iter_field_types(item, None))
                )
    previous_shares = None
    for date, schemas in sorted(schemas_by_date.items()):
        counts = Counter(field for schema in schemas for field in schema)
        for field in {*counts, *(previous_shares or ())}:
            previous_share = (
                None if previous_shares is None else previous_shares.get(field, 0.0)
            )
            yield date, *field, counts[field], counts[field] / len(
                schemas
            ), previous_share
        previous_shares = {
            field: count / len(schemas) for field, count in counts.items()
        }


def test_drift_matches_reference_for_irregular_nested_items(spark):
    rng = random.Random(1)

    def generate_value(depth):
        if depth == 0 or rng.random() < 0.3:
            return rng.choice(SCALARS)
        members = {
            key: generate_value(depth - 1) for key in rng.sample(KEYS, rng.randrange(4))
        }
        return members if rng.random() < 0.7 else list(members.values())

    bodies = [
        json.dumps({"data": [generate_value(4) for _ in range(9)]}, indent=i % 2)
        for i in range(9)
    ]
    dated_bodies = [
        *zip([1, 2, 7] * 3, bodies),
        (3, '{"data": [1, []]}'),
        (4, '{"data": [{}]}'),
    ]
    dated_bodies.append(
        (7, '{"data": [{"a": {"lost": 1}, "\\u0061": 1e999, "b": "Infinity"}]}')
    )
    dated_bodies.append((7, '{"data": [' + '{"deep": [' * 7 + "null" + "]}" * 8))
    pages = [
        {"crawl_date": day(day_number), "body": body}
        for day_number, body in dated_bodies
    ]
    # A duplicate fetch, a failed fetch and a truncated body, none of which should be counted.
    ignored_pages = [
        pages[0] | override
        for override in ({"fetch_id": 1}, {"status": 500}, {"body": bodies[0][:-1]})
    ]
    assert_rows_equal(
        api_field_drift(table(spark, "api_pages", pages + ignored_pages)),
        compute_expected_drift(pages),
    )


def test_items_that_differ_only_in_values_share_a_shape(spark):
    items = [{"n4me": f"Item {i}", "price": -1.5 * i, "tags": [i]} for i in range(500)]
    pages_df = table(spark, "api_pages", [{"body": json.dumps({"data": items})}])
    assert collect_sorted_tuples(count_item_shapes(pages_df)) == [
        (day(1), '{"n4me":"","price":0,"tags":[0]}', 500)
    ]
