"""Resolve catalog keys that refer to the same offer across title and URL changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrack.functions.text import has_text
from shelftrack.operators.graph import connected_components
from shelftrack.operators.joins import join_lookup
from shelftrack.schemas import PRODUCT_KEY
from shelftrack.sources.scratch import materialize

_KEY = list(PRODUCT_KEY)


def product_identity_groups(listings: DataFrame) -> DataFrame:
    """Group each source's titles into connected components linked by shared URLs.

    ``group_id`` is the group's lowest listing id, and ``current_name`` is its latest title.
    """
    url = F.when(has_text("product_url"), F.col("product_url")).alias("link")
    title_urls = materialize(
        listings.filter(has_text("name"))
        .groupBy(*_KEY, url)
        .agg(
            F.min("listing_id").alias("first"),
            F.max(F.struct("crawl_date", "listing_id")).alias("last"),
        )
    )
    products = title_urls.groupBy(*_KEY).agg(F.min("first").alias("node"))
    node_urls = materialize(join_lookup(title_urls, products, _KEY))

    with_url = node_urls.filter(F.col("link").isNotNull())
    url_hubs = with_url.groupBy("source", "link").agg(F.min("node").alias("hub"))
    edges = join_lookup(with_url, url_hubs, ["source", "link"]).select("node", "hub")
    grouped = join_lookup(
        node_urls, connected_components(edges), ["node"], "left"
    ).withColumn("group_id", F.coalesce("root", "node"))

    is_first_listing = F.col("first") == F.col("node")
    groups = grouped.groupBy("group_id").agg(
        F.count_if(is_first_listing).alias("group_products"),
        F.count_distinct("link").alias("group_urls"),
        F.max_by("name", "last").alias("current_name"),
    )
    members = grouped.filter(is_first_listing)
    return join_lookup(members, groups, ["group_id"]).select(*_KEY, *groups.columns)
