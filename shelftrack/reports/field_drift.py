"""Detect daily schema drift in the JSON feed's items without a predefined schema.

Extraction silently turns a renamed or retyped field into zeros and nulls. This report surfaces it
as a day-over-day drop in the share of items with that field and type. Items are first reduced to
their shapes (JSON with placeholder values), so only a few distinct shapes need to be traversed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrack.functions.numbers import total
from shelftrack.functions.variants import accept_repeated_keys, as_type, parse_document
from shelftrack.operators.fetches import fetch_failed
from shelftrack.sources.frames import literal_table, union_tables
from shelftrack.sources.scratch import materialize

_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "0": "number",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_STRING_BODY_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NEXT_NUMBER_PATTERN = rf'\G((?:"{_STRING_BODY_PATTERN}"|[^"\d-]++)*+){_NUMBER_PATTERN}'
# Capture object keys in full, but only the enclosing quotes of string values.
_STRING_PATTERN = f'("{_STRING_BODY_PATTERN}":)|("){_STRING_BODY_PATTERN}(")'
_LEVELS_PER_PASS = 4

_DAY_PAIRS_SCHEMA = {
    "crawl_date": "date",
    "report_date": "date",
    "items": "bigint",
    "opens": "boolean",
}


def api_field_drift(api_pages: DataFrame) -> DataFrame:
    """Compute the daily ``share`` of items containing each ``path`` and ``json_type`` pair.

    Paths use dot notation, with ``[]`` for array elements. Dates without items are skipped.
    A pair is also reported on the date it disappears. ``previous_share`` is null on the
    report's first date.
    """
    shapes = materialize(count_item_shapes(api_pages))
    daily_counts = sorted(shapes.groupBy("crawl_date").sum("items").collect())
    # Map each crawl date to itself and the next report date for the day-over-day comparison.
    date_pairs = [
        (crawl_date, report_date, item_count, report_date == daily_counts[0][0])
        for index, (crawl_date, item_count) in enumerate(daily_counts)
        for report_date, _ in daily_counts[index : index + 2]
    ]
    date_lookup = F.broadcast(
        literal_table(api_pages.sparkSession, date_pairs, _DAY_PAIRS_SCHEMA)
    )
    is_current = F.col("crawl_date") == F.col("report_date")
    share = F.col("carriers") / F.col("items")
    return (
        _count_fields(shapes)
        .join(date_lookup, "crawl_date")
        .groupBy("report_date", "path", "json_type")
        .agg(
            total(F.when(is_current, F.col("carriers"))).alias("item_count"),
            total(F.when(is_current, share)).alias("share"),
            F.when(~F.bool_or("opens"), total(F.when(~is_current, share))).alias(
                "previous_share"
            ),
        )
        .withColumnRenamed("report_date", "crawl_date")
    )


def count_item_shapes(api_pages: DataFrame) -> DataFrame:
    """Count ``items`` per date and ``outline`` (the item's JSON with placeholder values)."""
    accept_repeated_keys(api_pages.sparkSession)
    # Zero out numbers first, as parsing converts any outside the double range to strings.
    body = F.regexp_replace("body", _NEXT_NUMBER_PATTERN, "$1 0 ")
    elements = parse_document(body, "struct<data:array<variant>>")["data"]
    shapes = F.transform(
        elements,
        lambda item: F.regexp_replace(F.to_json(item), _STRING_PATTERN, "$1$2$3"),
    )
    successful_fetches = api_pages.filter(~fetch_failed())
    pages = successful_fetches.select(
        "fetch_id", "crawl_date", shapes.alias("outlines")
    )
    items = pages.distinct().select(
        "crawl_date", F.explode_outer("outlines").alias("outline")
    )
    objects = items.filter(F.col("outline").startswith("{"))
    return objects.groupBy("crawl_date", "outline").agg(F.count("*").alias("items"))


def _count_fields(shapes: DataFrame) -> DataFrame:
    """Count the items containing each path and type per date, as ``carriers``.

    Shapes are traversed breadth-first, a few levels per pass. Each row tracks its unexpanded
    objects and arrays in ``open``.
    """
    root = _json_node(F.lit(None).cast("string"), F.parse_json("outline"))
    empty_fields = F.array().cast("array<struct<path:string,json_type:string>>")
    pending = shapes.withColumns({"open": F.array(root), "found": empty_fields}).drop(
        "outline"
    )
    completed_dfs = []
    while not completed_dfs or not pending.isEmpty():
        for _ in range(_LEVELS_PER_PASS):
            pending = pending.withColumn(
                "open", F.flatten(F.transform("open", _child_nodes))
            )
            fields = F.transform("open", lambda node: node.dropFields("value"))
            containers = F.filter(
                "open", lambda node: node["json_type"].isin("object", "array")
            )
            pending = pending.withColumns(
                {"found": F.array_union("found", fields), "open": containers}
            )
        pending = materialize(pending)
        completed_dfs.append(pending.filter(F.size("open") == 0).drop("open"))
        pending = pending.filter(F.size("open") > 0)
    fields = union_tables(*completed_dfs).select(
        "crawl_date", "items", F.inline("found")
    )
    return fields.groupBy("crawl_date", "path", "json_type").agg(
        F.sum("items").alias("carriers")
    )


def _json_node(path: Column, value: Column) -> Column:
    type_map = F.create_map(
        *[F.lit(x) for pair in _JSON_TYPE_BY_FIRST_CHAR.items() for x in pair]
    )
    json_type = type_map[F.coalesce(F.left(F.to_json(value), F.lit(1)), F.lit("n"))]
    return F.struct(
        path.alias("path"), json_type.alias("json_type"), value.alias("value")
    )


def _child_nodes(node: Column) -> Column:
    path, value = node["path"], node["value"]
    entries = F.map_entries(as_type(value, "map<string,variant>"))
    elements = as_type(value, "array<variant>")
    return F.coalesce(
        F.transform(
            entries,
            lambda entry: _json_node(
                F.concat_ws(".", path, entry["key"]), entry["value"]
            ),
        ),
        F.transform(
            elements, lambda element: _json_node(F.concat(path, F.lit("[]")), element)
        ),
    )
