"""Cluster a catch-all category into market segments using full titles and prices.

A word or bigram is *distinctive* if its products' price distribution differs clearly from the
category's. This keeps "tempered glass" and "20000mAh" and drops colours and slogans. Products are
first grouped by their most distinctive term. Groups that share distinctive terms more often than
expected by chance, such as synonyms, are merged. Each title is then assigned to a segment by a
weighted vote of its terms. Vietnamese titles start with the product type, so each segment is
named after its most frequent title prefix.
"""

import heapq
from collections import Counter, defaultdict
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrack.functions.text import tokenize_title, word_bigrams
from shelftrack.operators.graph import connected_components
from shelftrack.operators.joins import join_lookup
from shelftrack.operators.offers import filter_priced
from shelftrack.reports.catalog import volume_aggregates
from shelftrack.rules import OTHER_CATEGORY
from shelftrack.sources.scratch import materialize, materialize_measured

UNSEGMENTED = "other"

_BRACKETED_SLOGAN = r"\[[^\[\]]*\]|\([^()]*\)"
_PRICE_BANDS = 8
# Minimum log-likelihood ratio of a distinctive term's price bands, in total and per product.
_MIN_EVIDENCE, _MIN_DIVERGENCE = 8.0, 0.25
# Minimum ratio of observed to expected term overlap for two groups to merge.
_MIN_LIFT = 1.2
# Round lifts to this many decimals so that summation order does not affect tie-breaking.
_LIFT_DECIMALS = 9
# Maximum group pairs in a family clustered by a single task. Does not affect the result.
_PAIRS_PER_TASK = 1_000_000
# The self-join on term is salted into tiles of about this many groups per side.
_TILE_SIDE = 1000
_PAIR_COLUMNS = ("group", "other")


def _price_quartile(quartile: int) -> Column:
    valid_price = F.when(F.col("price") > 0, F.col("price"))
    return F.percentile_approx(valid_price, [0.25, 0.5, 0.75])[quartile - 1]


def _select_distinctive_terms(products: DataFrame) -> DataFrame:
    """Return each distinctive ``term`` with its ``strength``."""
    quantiles = [band / _PRICE_BANDS for band in range(1, _PRICE_BANDS)]
    boundaries = (
        filter_priced(products).agg(F.percentile_approx("price", quantiles)).scalar()
    )
    band = F.size(F.filter("cuts", lambda boundary: boundary < F.col("price"))).alias(
        "band"
    )
    banded = (
        filter_priced(products).withColumn("cuts", boundaries).select(band, "terms")
    )
    band_shares = F.array(
        *[F.avg((F.col("band") == i).cast("int")) for i in range(_PRICE_BANDS)]
    )
    expected = banded.agg(band_shares).scalar()[F.col("band")]

    count = F.col("count")
    term_count = F.sum(count)
    llr = F.sum(count * F.log(count / F.col("expected"))) - term_count * F.log(
        term_count
    )
    is_distinctive = (llr >= _MIN_EVIDENCE) & (llr / term_count >= _MIN_DIVERGENCE)
    strength = F.when(
        is_distinctive, F.round(llr / term_count * F.log(term_count), 9)
    ).alias("strength")
    counts = (
        banded.select("band", F.explode("terms").alias("term"))
        .groupBy("term", "band")
        .count()
    )
    return (
        counts.withColumn("expected", expected).groupBy("term").agg(strength).dropna()
    )


def _with_term_share(counts: DataFrame) -> DataFrame:
    """Add each group's ``share`` of a term's occurrences and the term's salt count (``parts``)."""
    salt_count = F.ceil(F.count("*") / _TILE_SIDE).alias("parts")
    terms = counts.groupBy("term").agg(F.sum("count").alias("uses"), salt_count)
    return join_lookup(counts, terms, ["term"]).withColumn(
        "share", F.col("count") / F.col("uses")
    )


def _compute_group_flows(profiles: DataFrame) -> DataFrame:
    """Compute the weighted term overlap (``flow``) of each group pair, salting skewed terms."""
    salt = F.pmod(F.xxhash64("group"), "parts")
    all_salts = F.explode(F.expr("sequence(0, parts - 1)"))
    left = profiles.select(
        "term", salt.alias("row"), all_salts.alias("column"), "group", "count"
    )
    right = profiles.select(
        "term", all_salts.alias("row"), salt.alias("column"), "group", "share"
    )
    pairs = left.join(
        right.withColumnRenamed("group", "other"), ["term", "row", "column"]
    )
    flow = F.round(F.sum(F.col("count") * F.col("share")), 6).alias("flow")
    return pairs.groupBy("group", "other").agg(flow)


def _merge_groups(profiles: DataFrame) -> DataFrame:
    """Map each ``group`` to a ``segment`` by agglomerative clustering, highest lift first.

    A merged group's lift is a weighted mean of its members' lifts, so groups can only merge within
    a *family*: a connected component of pairs that meet the lift threshold. Each family is
    clustered in a single task. Oversized families are first reduced by repeatedly merging all
    mutual best pairs in parallel, which is safe because other merges cannot change those pairs.
    """
    flows = materialize_measured(_compute_group_flows(profiles))
    total = flows.agg(F.sum("flow")).first()[0]
    flows = _assign_families(flows, total)
    assignments = profiles.select("group", F.col("group").alias("segment")).distinct()
    while True:
        flows = flows.groupBy("family", *_PAIR_COLUMNS).agg(F.sum("flow").alias("flow"))
        flows = materialize_measured(flows)
        oversized = (
            flows.groupBy("family").count().filter(F.col("count") > _PAIRS_PER_TASK)
        )
        if oversized.isEmpty():
            break
        merges = _find_mutual_best_pairs(
            _find_merge_candidates(flows.join(oversized, "family", "semi"), total)
        )
        if (merges := materialize_measured(merges)).isEmpty():
            flows = flows.join(oversized, "family", "anti")
            break
        assignments = materialize_measured(
            _remap_groups(assignments, "segment", merges)
        )
        flows = _remap_groups(_remap_groups(flows, "group", merges), "other", merges)
    merges = flows.groupBy("family").applyInArrow(
        _make_family_clusterer(total), "merged string, kept string"
    )
    return _remap_groups(assignments, "segment", materialize_measured(merges))


def _find_merge_candidates(flows: DataFrame, total: float) -> DataFrame:
    """Return the pairs with ``group < other`` whose ``lift`` meets the merge threshold."""
    sizes = flows.groupBy("group").agg(F.sum("flow"))
    pairs = flows.filter(F.col("group") < F.col("other"))
    for side in _PAIR_COLUMNS:
        pairs = join_lookup(pairs, sizes.toDF(side, f"{side}_size"), [side])
    lift = F.col("flow") * total / (F.col("group_size") * F.col("other_size"))
    return pairs.withColumn("lift", F.round(lift, _LIFT_DECIMALS)).filter(
        F.col("lift") >= _MIN_LIFT
    )


def _assign_families(flows: DataFrame, total: float) -> DataFrame:
    """Add ``family``, converting cross-family flows to self-loops to preserve group sizes."""
    roots = connected_components(
        _find_merge_candidates(flows, total).select(*_PAIR_COLUMNS)
    )
    for side in _PAIR_COLUMNS:
        flows = join_lookup(flows, roots.toDF(side, f"{side}_root"), [side], "left")
    family, other_family = (F.coalesce(f"{side}_root", side) for side in _PAIR_COLUMNS)
    other = F.when(family == other_family, F.col("other")).otherwise(F.col("group"))
    return flows.withColumns({"family": family, "other": other})


def _remap_groups(rows: DataFrame, name: str, merges: DataFrame) -> DataFrame:
    """Replace each ``merged`` group in column ``name`` with its ``kept`` group."""
    rows = join_lookup(rows, merges.withColumnRenamed("merged", name), [name], "left")
    return rows.withColumn(name, F.coalesce("kept", name)).drop("kept")


def _find_mutual_best_pairs(candidates: DataFrame) -> DataFrame:
    """Return the ``merged`` and ``kept`` groups that are each other's highest-lift candidate."""
    pair = F.struct(
        -F.col("lift"), F.col("group").alias("kept"), F.col("other").alias("merged")
    )
    endpoints = candidates.select(
        F.explode(F.array("group", "other")).alias("end"), pair.alias("pair")
    )
    best_pairs = endpoints.groupBy("end").agg(F.min("pair").alias("pair"))
    return (
        best_pairs.groupBy("pair.merged", "pair.kept")
        .count()
        .filter("count = 2")
        .drop("count")
    )


def _make_family_clusterer(total: float) -> Callable[[pa.Table], pa.Table]:
    """Build the UDF that clusters one family, nested so it is pickled by value for executors."""

    def cluster_family(pairs: pa.Table) -> pa.Table:
        flows = defaultdict(Counter)
        merges = {}
        heap = []
        lifts = {}
        for group, other, flow in zip(
            *[pairs[name].to_pylist() for name in (*_PAIR_COLUMNS, "flow")]
        ):
            flows[group][other] = flow
        sizes = {group: outflows.total() for group, outflows in flows.items()}

        def update_lift(left: str, right: str) -> None:
            lift = round(
                flows[left][right] * total / (sizes[left] * sizes[right]),
                _LIFT_DECIMALS,
            )
            if lift >= _MIN_LIFT and lift != lifts.get((left, right)):
                heapq.heappush(heap, (-lift, left, right))
            lifts[left, right] = lift

        for group, outflows in flows.items():
            for other in outflows:
                if group < other:
                    update_lift(group, other)
        while heap:
            neg_lift, target, source = heapq.heappop(heap)
            if (
                target in merges
                or source in merges
                or lifts[target, source] != -neg_lift
            ):
                continue
            merges[source] = target
            sizes[target] += sizes.pop(source)
            flows[target].update(flows.pop(source))
            for other, flow in flows[target].items():
                if other != target and other not in merges:
                    flows[other][target] = flow
                    update_lift(*sorted([target, other]))
        for source, target in reversed(merges.items()):
            merges[source] = merges.get(target, target)
        columns = [
            pa.array(list(groups), pa.string()) for groups in (merges, merges.values())
        ]
        return pa.table(columns, ["merged", "kept"])

    return cluster_family


def assign_segments(catalog: DataFrame, category: str = OTHER_CATEGORY) -> DataFrame:
    """Assign a ``segment`` to each product in a category.

    All groups are clustered, regardless of size. Titles with no distinctive term get ``other``.
    """
    products = materialize(
        catalog.filter(F.col("category") == category)
        .select("id", "name", "price", "sold_count", "est_monthly_revenue")
        .withColumn("terms", tokenize_title("name"))
        .withColumn("terms", F.array_union("terms", word_bigrams(F.col("terms"))))
    )
    terms = products.select("id", F.explode("terms").alias("term"))
    occurrences = materialize(
        terms.join(materialize(_select_distinctive_terms(products)), "term")
    )

    groups = occurrences.groupBy("id").agg(
        F.max_by("term", F.struct("strength", "term")).alias("group")
    )
    profiles = materialize(
        _with_term_share(
            occurrences.join(groups, "id").groupBy("term", "group").count()
        )
    )
    group_segments = _merge_groups(profiles)
    share = F.sum("share").alias("share")
    term_weights = (
        profiles.join(group_segments, "group").groupBy("term", "segment").agg(share)
    )
    assignments = materialize(
        occurrences.join(term_weights, "term")
        .groupBy("id", "segment")
        .agg(share)
        .groupBy("id")
        .agg(
            F.max_by("segment", F.struct(F.round("share", 6), "segment")).alias(
                "segment"
            )
        )
    )
    named = join_lookup(
        assignments,
        _derive_segment_names(products.join(assignments, "id")),
        ["segment"],
    )
    labels = named.select("id", F.col("opening").alias("segment"))
    return (
        products.drop("terms")
        .join(labels, "id", "left")
        .fillna({"segment": UNSEGMENTED})
    )


def _derive_segment_names(products: DataFrame) -> DataFrame:
    """Name each segment by its most frequent two-word prefix. Segments with the same name merge."""
    words = tokenize_title(F.regexp_replace("name", _BRACKETED_SLOGAN, " "))
    prefix = F.array_join(F.slice(words, 1, 2), " ").alias("opening")
    top_prefix = F.max_by("opening", F.struct("count", "opening")).alias("opening")
    return (
        products.groupBy("segment", prefix).count().groupBy("segment").agg(top_prefix)
    )


def title_segments(catalog: DataFrame, category: str = OTHER_CATEGORY) -> DataFrame:
    """Return one row per segment of a category with its size, sales, prices and best seller."""
    return (
        assign_segments(catalog, category)
        .groupBy("segment")
        .agg(
            *volume_aggregates(),
            _price_quartile(1).alias("low_price"),
            _price_quartile(2).alias("median_price"),
            _price_quartile(3).alias("high_price"),
            F.max_by("name", F.struct("sold_count", "id")).alias("best_seller"),
        )
    )
