"""Score products with PageRank on the bipartite graph of search terms and their results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrack.operators.joins import join_lookup
from shelftrack.operators.offers import filter_named, result_rank
from shelftrack.schemas import PRODUCT_KEY
from shelftrack.sources.scratch import materialize

_STEPS_PER_CHECKPOINT = 5


def search_prominence(
    listings: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank after ``iterations``, weighting listings by ``1 / rank``.

    The graph is bipartite, so a product's final score depends on only one side (terms or products)
    per iteration. Only that side is computed, which halves the work.
    """
    weight = 1 / F.greatest(result_rank(), F.lit(1))
    term_products = materialize(
        filter_named(listings)
        .select("listing_id", "search_query", *PRODUCT_KEY, weight.alias("weight"))
        .distinct()
        .groupBy("search_query", *PRODUCT_KEY)
        .agg(F.sum("weight").alias("weight"), F.min("listing_id").alias("first"))
    )
    terms = term_products.groupBy("search_query").agg(F.min("first").alias("term"))
    products = term_products.groupBy(*PRODUCT_KEY).agg(
        F.min("first").alias("product"), F.count("*").alias("terms")
    )
    with_ids = join_lookup(
        join_lookup(term_products, terms, ["search_query"]), products, PRODUCT_KEY
    )
    edges = materialize(with_ids.select("term", "product", "weight"))
    num_nodes = (
        edges.agg(F.count_distinct("term") + F.count_distinct("product")).first()[0]
        or 1
    )

    src, dst = ("product", "term") if iterations % 2 == 0 else ("term", "product")
    weighted_degree = F.sum("weight").alias("strength")
    contributions = F.sum(F.col("score") * F.col("weight") / F.col("strength"))
    next_score = ((1 - damping) / num_nodes + damping * contributions).alias("score")
    scores = edges.groupBy(src).agg(
        F.lit(1 / num_nodes).alias("score"), weighted_degree
    )
    for iteration in range(1, iterations + 1):
        scores = (
            join_lookup(edges, scores, [src])
            .groupBy(dst)
            .agg(next_score, weighted_degree)
        )
        src, dst = dst, src
        if iteration % _STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return products.join(scores, "product").select(
        *PRODUCT_KEY, "terms", F.col("score").alias("prominence")
    )
