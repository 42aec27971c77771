"""Import legacy warehouse tables into an empty or already populated warehouse."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrack.functions.numbers import zero_if_null
from shelftrack.operators.merge import MergeRule, to_catalog_rows, merge_by_product
from shelftrack.operators.ordered import surrogate_id
from shelftrack.operators.snapshots import prepare_external_snapshots
from shelftrack.plans.load import recover
from shelftrack.schemas import API, COLUMN_DEFAULTS, WEB
from shelftrack.session import estimate_num_tasks
from shelftrack.sources.frames import conform_to_schema, union_tables
from shelftrack.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_MAX_LOGGED_LABELS = 20


def import_warehouse(
    warehouse: Warehouse,
    catalog: DataFrame,
    history: DataFrame,
    calendar: DataFrame | None = None,
    source_labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Import legacy tables with remapped source labels and return row counts per unmapped label.

    A product in both catalogs takes its refreshed columns from the most recent crawl (the current
    row wins ties) and its other columns from the legacy row. Legacy history rows and sale periods
    are inserted only if their key is absent. The import is idempotent, and rerunning it completes
    an interrupted import. Nothing is written if the remapped rows violate a constraint.
    """
    label_map = dict(source_labels or {})
    source = F.col("source")
    sources = catalog.select(source).union(history.select(source))
    unmapped = sources.filter(~source.isin(list(label_map))).groupBy(source).count()
    for label, row_count in unmapped.orderBy(F.desc("count"), source).take(
        _MAX_LOGGED_LABELS
    ):
        level = logging.INFO if label in (API, WEB) else logging.WARNING
        log.log(
            level,
            "The source label %r of %d rows is not mapped, and stays",
            label,
            row_count,
        )
    if label_map:
        catalog, history = (
            df.replace(label_map, subset="source") for df in (catalog, history)
        )

    if not any(
        table.labels()
        for table in (warehouse.catalog, warehouse.history, warehouse.calendar)
    ):
        warehouse.import_tables(catalog, history, calendar)
        return unmapped

    warehouse.check_tables(catalog, history, calendar)
    recover(warehouse)
    legacy_catalog = conform_to_schema(
        catalog, warehouse.catalog.layout, COLUMN_DEFAULTS
    )
    warehouse.catalog.replace(_merge_catalogs(warehouse.catalog.read(), legacy_catalog))
    num_tasks = max(
        estimate_num_tasks(history.count()),
        warehouse.spark.sparkContext.defaultParallelism,
    )
    missing_snapshots = prepare_external_snapshots(
        history, warehouse.history.read(), num_tasks
    )
    warehouse.history.append(missing_snapshots, min_tasks=num_tasks)
    if calendar is not None:
        current = warehouse.calendar.read()
        new_id = zero_if_null(current.agg(F.max("id")).scalar()) + surrogate_id(
            ["period_name"]
        )
        new_periods = calendar.join(current, "period_name", "left_anti")
        warehouse.calendar.append(new_periods.withColumn("id", new_id))
    return unmapped


def _merge_catalogs(current: DataFrame, legacy: DataFrame) -> DataFrame:
    combined = union_tables(current, legacy.drop("id"))
    rule = MergeRule(combined.columns)
    is_current = F.isnotnull("id")
    frozen = F.min_by(rule.frozen_part(), is_current)
    refreshed = F.max_by(rule.refreshed_part(), F.struct("crawled_at", is_current))
    return to_catalog_rows(
        merge_by_product(combined, current, frozen=frozen, refreshed=refreshed)
    )
