"""Queries on products, prices, sales and search results."""

from pyspark.sql import DataFrame, SparkSession

from shelftrack.reports import catalog, history, periods, pricing, rivals, sales, search
from shelftrack.sources.scratch import new_scratch_path
from shelftrack.sources.store import publish
from shelftrack.sources.tables import read_table


def top_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by estimated revenue per source and category."""
    return catalog.top_revenue(read_table(spark, data_dir, "all_products"))


def landed_price_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the marketplaces' mean prices, including shipping, by category and brand."""
    return catalog.landed_price_compare(read_table(spark, data_dir, "all_products"))


def rating_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review totals, star rating shares and mean score by source and brand."""
    return catalog.rating_quality(read_table(spark, data_dir, "all_products"))


def discount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product count, units sold and revenue by source and ten-point discount band."""
    return catalog.discount_profile(read_table(spark, data_dir, "all_products"))


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard totals for every combination of source, category and brand."""
    cube = catalog.market_cube(read_table(spark, data_dir, "all_products"))
    return publish(cube, new_scratch_path(spark, "market-cube"))


def shop_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each marketplace's shops by revenue and report revenue concentration."""
    return catalog.shop_leaderboard(read_table(spark, data_dir, "all_products"))


def cross_source_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheaper source and the price gap for titles listed on both marketplaces."""
    return pricing.cross_source_price_gap(read_table(spark, data_dir, "all_products"))


def best_buy_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto frontier over price, score and reviews per category and brand."""
    return pricing.best_buy_frontier(read_table(spark, data_dir, "all_products"))


def competitor_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and sales of competitors priced within 10% of each product."""
    return pricing.competitor_price_band(read_table(spark, data_dir, "all_products"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers within each category, such as bait prices and typos."""
    return pricing.price_outliers(read_table(spark, data_dir, "all_products"))


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's change in price and sold count between consecutive snapshots."""
    return history.price_trend(read_table(spark, data_dir, "price_history"))


def history_to_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history compacted to one validity interval per run of unchanged prices."""
    intervals = history.history_to_intervals(
        read_table(spark, data_dir, "price_history")
    )
    return publish(intervals, new_scratch_path(spark, "price-intervals"))


def history_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series of price and sold count for each product."""
    return history.history_gap_fill(read_table(spark, data_dir, "price_history"))


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained daily price index per source and category."""
    return history.price_index(read_table(spark, data_dir, "price_history"))


def price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates when a product's price fell at least 10% below its 30-day low."""
    return history.price_drop_alerts(read_table(spark, data_dir, "price_history"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily price quantiles per source and category."""
    return history.approx_price_quantiles(read_table(spark, data_dir, "price_history"))


def weekly_brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's weekly share of units sold per category."""
    return sales.weekly_brand_share(read_table(spark, data_dir, "price_history"))


def observed_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue derived from each product's history with the stored estimate."""
    return sales.observed_monthly_revenue(read_table(spark, data_dir, "price_history"))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's out-of-stock intervals and restock dates."""
    return sales.stockout_spells(read_table(spark, data_dir, "listings"))


def sale_period_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare snapshot counts and mean prices by category across sale periods and other dates."""
    return periods.sale_period_compare(
        read_table(spark, data_dir, "price_history"),
        read_table(spark, data_dir, "sale_periods"),
    )


def inflated_sale_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose sale discount is fully offset by a pre-sale markup."""
    return periods.inflated_sale_discounts(
        read_table(spark, data_dir, "price_history"),
        read_table(spark, data_dir, "sale_periods"),
    )


def sale_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the same products' sales rates during each sale and the preceding two weeks."""
    return periods.sale_uplift(
        read_table(spark, data_dir, "price_history"),
        read_table(spark, data_dir, "sale_periods"),
    )


def catalog_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog as of the start of each sale period."""
    return periods.catalog_as_of(
        read_table(spark, data_dir, "price_history"),
        read_table(spark, data_dir, "sale_periods"),
    )


def search_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each product's rank per search term across consecutive crawls."""
    return search.search_rank_moves(read_table(spark, data_dir, "listings"))


def co_listed_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five competitors by co-occurrence on result pages."""
    return rivals.co_listed_rivals(read_table(spark, data_dir, "listings"))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week distinct product counts per source and category."""
    return search.approx_distinct_products(read_table(spark, data_dir, "listings"))


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that make up at least 0.1% of all results, typically sponsored or generic."""
    return search.heavy_hitter_products(read_table(spark, data_dir, "listings"))
