"""Find each product's top rivals by the Jaccard similarity of their result page sets.

A regular page lists a few dozen products, so it generates a bounded number of pairs per listing.
Crowded pages are excluded from pair generation. Instead, products with nearly identical sets of
crowded pages are matched by a subset lookup, and an upper bound on similarity determines whether
any other product could rank higher. The candidate search is widened only for products where
that bound is inconclusive.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftrack.functions.numbers import zero_if_null, total
from shelftrack.operators.joins import join_lookup
from shelftrack.operators.offers import filter_named
from shelftrack.operators.ordered import top_per_group
from shelftrack.schemas import PRODUCT_KEY
from shelftrack.sources.frames import union_tables
from shelftrack.sources.scratch import materialize

_MIN_SHARED_PAGES = 2
_PAGE_KEY = ["source", "page_id"]
_PAIR_KEY = ["product", "rival"]
_VISITS_PER_TASK = 200_000

# Two products are near matches if each has at most this many crowded pages that the other lacks.
_NEAR = 3
# Products on more crowded pages than this have too many subsets for the near-match lookup.
_MAX_LOOKUP_PAGES = 20


def co_listed_rivals(
    listings: DataFrame, limit: int = 5, crowded_above: int = 500
) -> DataFrame:
    """Return each product's top ``limit`` rivals by page overlap, requiring two shared pages.

    ``crowded_above`` only selects how a page is processed; it never changes the result.
    """
    products, visits = _products_and_visits(listings)
    crowded_pages = materialize(
        visits.groupBy(*_PAGE_KEY).count().filter(F.col("count") > crowded_above)
    )
    shared = _count_shared_pages(visits.join(crowded_pages, _PAGE_KEY, "left_anti"))
    if not crowded_pages.isEmpty():
        crowded_visits = visits.join(crowded_pages, _PAGE_KEY)
        shared = _add_crowded_pages(shared, crowded_visits, products, limit)
    return _rank_rivals(shared, products, limit).select(
        *PRODUCT_KEY, "rival_rank", "rival_name", "shared_pages", "overlap"
    )


def _select_top_candidates(
    shared: DataFrame, products: DataFrame, limit: int
) -> DataFrame:
    """Select each product's top ``limit`` pairs, including ties, without shuffling product names."""
    page_counts = products.select("product", "pages").hint("shuffle_hash")
    shared_pages = F.col("shared_pages")
    scored = (
        shared.filter(shared_pages >= _MIN_SHARED_PAGES)
        .join(page_counts.toDF("rival", "rival_pages"), "rival")
        .join(page_counts, "product")
        .withColumn(
            "overlap",
            shared_pages / (F.col("pages") + F.col("rival_pages") - shared_pages),
        )
    )
    # Partitioning by the join key itself would prevent Spark from splitting skewed partitions.
    rank_window = Window.partitionBy(F.bitwise_not("product")).orderBy(
        F.desc("overlap"), shared_pages.desc()
    )
    ranked = scored.select(
        *_PAIR_KEY, shared_pages, "overlap", F.rank().over(rank_window).alias("place")
    )
    return ranked.filter(F.col("place") <= limit).drop("place")


def _rank_rivals(shared: DataFrame, products: DataFrame, limit: int) -> DataFrame:
    rivals = products.select(
        F.col("product").alias("rival"), F.col("name").alias("rival_name")
    )
    scored = _select_top_candidates(shared, products, limit).join(rivals, "rival")
    order_by = [F.desc("overlap"), F.desc("shared_pages"), "rival_name"]
    return top_per_group(scored, ["product"], order_by, limit, "rival_rank").join(
        products, "product"
    )


def _products_and_visits(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return products on enough pages to have a rival, keyed by numeric id, and their visits.

    A visit is a distinct (page, product) pair.
    """
    first_listing_id = F.min("listing_id").alias("product")
    product_ids = materialize(
        filter_named(listings).groupBy(*PRODUCT_KEY).agg(first_listing_id)
    )
    visits = join_lookup(filter_named(listings), product_ids, PRODUCT_KEY).select(
        *_PAGE_KEY, "product"
    )
    visits = materialize(visits.distinct())
    page_counts = visits.groupBy("product").agg(F.count("*").alias("pages"))
    products = materialize(
        product_ids.join(
            page_counts.filter(F.col("pages") >= _MIN_SHARED_PAGES), "product"
        )
    )
    return products, materialize(
        join_lookup(visits, products.select("product"), ["product"])
    )


def _count_shared_pages(visits: DataFrame) -> DataFrame:
    """Count the regular (non-crowded) pages shared by each pair of products."""
    pages = visits.groupBy(*_PAGE_KEY).agg(
        F.sort_array(F.collect_list("product")).alias("shown")
    )
    # Co-locate similar pages by MinHash so partial aggregation collapses many repeated pairs.
    min_hash = F.array_min(F.transform("shown", lambda product: F.xxhash64(product)))
    pages = pages.repartitionByRange(
        1 + visits.count() // _VISITS_PER_TASK, min_hash, "page_id"
    )
    later_products = F.slice("shown", F.col("index") + 2, F.size("shown"))
    pair_counts = (
        pages.select("shown", F.posexplode("shown").alias("index", "low"))
        .select("low", F.explode(later_products).alias("high"))
        .groupBy("low", "high")
        .agg(F.count("*").alias("shared_pages"))
    )
    directed_pairs = [
        F.struct(F.col(product).alias("product"), F.col(rival).alias("rival"))
        for product, rival in (("low", "high"), ("high", "low"))
    ]
    return pair_counts.select(F.inline(F.array(*directed_pairs)), "shared_pages")


def _add_crowded_pages(
    shared: DataFrame, visits: DataFrame, products: DataFrame, limit: int
) -> DataFrame:
    """Add crowded pages to the pair counts in ``shared``, plus the top rivals from those pages."""
    pages_by_size = F.sort_array(F.collect_list(F.struct("count", "page_id")))[
        "page_id"
    ]
    crowded_pages = visits.groupBy("product").agg(pages_by_size.alias("crowded"))
    sets = materialize(crowded_pages.join(products, "product"))

    page_lists = sets.select("product", "crowded")
    shared_crowded_count = zero_if_null(
        F.array_size(F.array_intersect("crowded", "rival_crowded"))
    )
    known_pairs = materialize(
        union_tables(shared, _near_rivals(sets, limit))
        .groupBy(_PAIR_KEY)
        .agg(total("shared_pages").alias("ordinary"))
        .join(page_lists, "product", "left")
        .join(page_lists.toDF("rival", "rival_crowded"), "rival", "left")
        .select(
            *_PAIR_KEY, (F.col("ordinary") + shared_crowded_count).alias("shared_pages")
        )
    )

    cutoffs = _rank_rivals(known_pairs, products, limit).filter(
        F.col("rival_rank") == limit
    )
    scored = sets.join(cutoffs.select("product", "overlap"), "product", "left").fillna(
        0.0
    )
    crowded_count = F.size("crowded")
    exceeds_far_bound = F.col("overlap") > crowded_count / (F.col("pages") + _NEAR + 1)
    is_final = exceeds_far_bound & (crowded_count <= _MAX_LOOKUP_PAGES - _NEAR)
    far_pairs = _far_candidates(scored.filter(~is_final), sets, limit).withColumn(
        "shared_pages", shared_crowded_count
    )
    union_size = F.col("pages") + F.col("rival_pages") - F.col("shared_pages")
    qualifying_pairs = far_pairs.filter(
        F.col("shared_pages") / union_size >= F.col("overlap")
    ).select(known_pairs.columns)
    return (
        known_pairs.union(qualifying_pairs)
        .groupBy(_PAIR_KEY)
        .agg(F.max("shared_pages").alias("shared_pages"))
    )


def _top_products_per_page_set(sets: DataFrame, limit: int) -> DataFrame:
    """For each ``crowded`` page set, keep products that could be top rivals on those pages alone."""
    return top_per_group(
        sets, ["source", "crowded"], ["pages", "name"], limit + 1, "place"
    )


def _near_rivals(sets: DataFrame, limit: int) -> DataFrame:
    """Find the top rivals for each subset of a product's crowded pages omitting up to ``_NEAR``."""
    subsets = sets.filter(F.size("crowded") <= _MAX_LOOKUP_PAGES).withColumn(
        "gap", F.lit(0)
    )
    for _ in range(_NEAR):
        # "gap" is the index to remove; an index past the end leaves the array unchanged.
        subsets = subsets.withColumn(
            "gap", F.explode(F.sequence("gap", F.size("crowded")))
        )
        remaining_pages = F.filter("crowded", lambda _, index: index != F.col("gap"))
        subsets = subsets.withColumn("crowded", remaining_pages)
    subsets = subsets.filter(F.size("crowded") >= _MIN_SHARED_PAGES)
    top_rivals = _top_products_per_page_set(subsets, limit).select(
        "source", "crowded", F.col("product").alias("rival")
    )
    return (
        subsets.join(top_rivals, ["source", "crowded"])
        .select(_PAIR_KEY)
        .filter("product != rival")
    )


def _far_candidates(unsettled: DataFrame, sets: DataFrame, limit: int) -> DataFrame:
    """Return pairs that could still reach a product's ``overlap`` cutoff, with both page lists.

    Uses prefix filtering: a qualifying rival can miss only a few of the product's pages, so it must
    be on one of the smallest. Pairs share at least two pages, so the rival's largest is skipped.
    """
    crowded_count = F.size("crowded")
    min_overlap = F.col("overlap")
    min_shared = F.greatest(
        F.floor(min_overlap * F.col("pages")), F.lit(_MIN_SHARED_PAGES)
    )
    prefix_pages = F.slice(
        "crowded",
        F.lit(1),
        F.greatest(crowded_count - min_shared + 1, F.lit(0)).cast("int"),
    )
    rivals = _top_products_per_page_set(sets, limit).select(
        "source",
        F.explode(F.slice("crowded", F.lit(1), crowded_count - 1)).alias("page_id"),
        F.col("product").alias("rival"),
        F.col("pages").alias("rival_pages"),
        F.col("crowded").alias("rival_crowded"),
    )
    has_similar_size = (
        F.least("pages", "rival_pages") / F.greatest("pages", "rival_pages")
        >= min_overlap
    )
    candidate_pairs = unsettled.withColumn("page_id", F.explode(prefix_pages)).join(
        rivals, _PAGE_KEY
    )
    return candidate_pairs.filter(
        has_similar_size & (F.col("product") != F.col("rival"))
    )
