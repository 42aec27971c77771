"""Estimate the price elasticity of demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrack.functions.numbers import safe_divide
from shelftrack.operators.offers import filter_priced
from shelftrack.operators.series import with_previous_snapshot
from shelftrack.schemas import PRODUCT_KEY


def price_elasticity(history: DataFrame) -> DataFrame:
    """Estimate the slope of log daily sales on log price for each source and category.

    Uses product fixed effects, so only within-product price changes contribute.
    """
    units_sold = F.col("sold_count") - F.col("previous_sold")
    observations = filter_priced(with_previous_snapshot(history)).filter(
        (F.datediff("crawl_date", "previous_date") == 1)
        & (F.col("previous_sold") > 0)
        & (F.col("previous_sold") < F.col("sold_count"))
    )
    log_price = F.log("price")
    log_units = F.log(units_sold)
    n_days = F.count("*")
    product_stats = observations.groupBy(*PRODUCT_KEY, "category").agg(
        n_days.alias("days"),
        (F.min("price") < F.max("price")).alias("repriced"),
        (F.covar_pop(log_price, log_units) * n_days).alias("xy"),
        (F.var_pop(log_price) * n_days).alias("xx"),
    )
    return (
        product_stats.filter("repriced")
        .groupBy("source", "category")
        .agg(
            F.count("*").alias("products"),
            F.sum("days").alias("observations"),
            safe_divide(F.sum("xy"), F.sum("xx")).alias("elasticity"),
        )
    )
