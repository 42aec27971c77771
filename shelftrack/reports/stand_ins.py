"""Report how much of the catalog depends on imputed values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftrack.functions.numbers import zero_if_null, total
from shelftrack.operators import snapshots
from shelftrack.operators.merge import collapse_batch, flatten_merge_structs
from shelftrack.schemas import IMPUTED_FIELDS, RUN_KEY
from shelftrack.sources.scratch import materialize

_GROUP_KEY = ("source", "category")
_IMPUTED_COLUMNS = (
    "sold_count",
    "review_count",
    "original_price",
    "stock_status",
    "review_score",
    "shop_name",
    "shop_location",
    "shipping_fee_est",
)


def stand_in_exposure(catalog: DataFrame, listings: DataFrame) -> DataFrame:
    """Count imputed values and the revenue based on them after each date's load.

    Expects prepared, imputed listings and returns one row per date, source and category. Uses
    cumulative deltas instead of building snapshots: each product state is added to its group when
    it takes effect and subtracted when it ends.
    """
    changes = materialize(collapse_batch(listings, RUN_KEY))
    runs = snapshots.collect_runs(changes)
    states = snapshots.state_spans(
        snapshots.product_timelines(catalog, changes, runs), runs
    )

    imputed_flags = {
        name: F.array_contains(IMPUTED_FIELDS, name).cast("int")
        for name in _IMPUTED_COLUMNS
    }
    revenue = zero_if_null("est_monthly_revenue")
    measures = {
        "products": F.lit(1),
        "filled_products": F.greatest(*imputed_flags.values()),
        **{f"filled_{name}": flag for name, flag in imputed_flags.items()},
        "real_revenue": revenue * (1 - imputed_flags["sold_count"]),
        "stand_in_revenue": revenue * imputed_flags["sold_count"],
    }
    sign = 1 - 2 * F.col("ends")
    deltas = (
        flatten_merge_structs(states)
        .select("*", F.posexplode(F.array("since", "until")).alias("ends", "step"))
        .filter(F.col("step") < len(runs))
        .groupBy(*_GROUP_KEY, "step")
        .agg(*[total(sign * value).alias(name) for name, value in measures.items()])
    )
    step_window = Window.partitionBy(*_GROUP_KEY).orderBy("step")
    steps = F.sequence(
        "step", F.lead("step", default=len(runs)).over(step_window) - 1
    ).alias("steps")
    return (
        deltas.select(
            *_GROUP_KEY,
            steps,
            *[F.sum(name).over(step_window).alias(name) for name in measures],
        )
        .withColumn("step", F.explode("steps"))
        .join(snapshots.build_run_table(catalog.sparkSession, runs), "step")
        .select(F.col("crawl_date").alias("run_date"), *_GROUP_KEY, *measures)
    )
