"""Product filters, price filters and search ranking shared by reports and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrack.rules import RESULTS_PER_PAGE


def filter_priced(df: DataFrame) -> DataFrame:
    """Keep rows with a positive price; 0 means unknown, and a negative price is a data error."""
    return df.filter(F.col("price") > 0)


def filter_named(listings: DataFrame) -> DataFrame:
    """Keep listings with a non-null product name."""
    return listings.filter(F.col("name").isNotNull())


def result_rank() -> Column:
    """Return a listing's 1-based rank in the results for its search term."""
    return (F.col("page").cast("bigint") - 1) * RESULTS_PER_PAGE + F.col("pos") + 1
