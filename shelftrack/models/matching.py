"""Match offers for the same physical product by title similarity (entity resolution).

Each title has a product kind and a *variant*: its tier, capacities and model numbers. Matching
titles are clustered transitively only if their variants are equal. A less specific cluster may
then merge into a more specific one, but only if it matches exactly one, so it never connects two
different variants.

The resulting master products are the same as those from an all-pairs comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrack.functions.text import has_text, tokenize_title
from shelftrack.operators.graph import connected_components
from shelftrack.operators.joins import join_lookup
from shelftrack.operators.ordered import surrogate_id
from shelftrack.operators.similarity import sort_words_by_rarity, word_set
from shelftrack.rules import PRODUCT_KINDS, TIER_WORDS
from shelftrack.schemas import PRODUCT_KEY
from shelftrack.sources.frames import union_tables
from shelftrack.sources.scratch import materialize, materialize_measured

_KEY = list(PRODUCT_KEY)

_VARIANT_WORD = r"^(?:[0-9]+(?:gb|tb|mah|w)|[a-z]+[0-9]+)$"
_MODEL_CODE = r"^[a-z]+[0-9]{3,}$"
# Bare numbers in brackets, percentages or durations (days, months, years) are not model numbers.
_PERIOD = r"ng[aà]\p{M}?y|th[aá]\p{M}?ng|n[aă]\p{M}?m"
_PROMO_PATTERN = rf"(?iu)\[[^\[\]]*\]|\([^()]*\)|[0-9]+ ?(?:%|{_PERIOD})"

# Skewed join keys are salted into tiles of about this many titles per side; every tile is joined.
_TILE_SIDE = 500
# Join keys for frequent words are split into weight bands, with this many per doubling of weight.
_BANDS_PER_DOUBLING = 2
# Tolerance on weight bounds, so that floating-point error never prunes a valid pair.
_ROUNDING_TOLERANCE = 1e-6

# Minimum IDF-weighted overlap, as a fraction of the lighter and the heavier title respectively.
_AGREEMENT, _AGREEMENT_BACK = 0.7, 0.5
# With a shared URL or model code, only this fraction of the lighter title has to overlap.
_CORROBORATED_SIMILARITY = 0.6
# Above this price ratio, a match requires a shared URL or model code, or identical word sets.
_PRICE_FACTOR = 3


def same_product_matching(catalog: DataFrame, listings: DataFrame) -> DataFrame:
    """Build a master catalog that maps every catalog or listing title to its physical product.

    Each master product takes the shortest title and the price range of its offers.
    """
    offers = materialize(_build_offers(catalog, listings))
    attributes = offers.select("node", "price", "kind", "variant")
    titles = materialize(
        sort_words_by_rarity(offers, ["node"]).join(attributes, "node")
    )
    links = (
        listings.filter(has_text("product_url")).select(*_KEY, "product_url").distinct()
    )
    url_hash = F.xxhash64("source", "product_url").alias("block")
    links = join_lookup(links, offers, _KEY).select("node", url_hash)
    title_count = titles.count()
    candidates = _generate_candidate_pairs(titles, links, title_count)
    roots = _assign_master_products(
        materialize(_filter_matching_pairs(candidates, titles, title_count))
    )

    matched = offers.join(roots, "node", "left").withColumn(
        "master_id", F.coalesce("root", "node")
    )
    masters = matched.groupBy("master_id").agg(
        F.min(F.struct(F.length("name"), "name"))["name"].alias("master_name"),
        F.count("*").alias("offers"),
        F.count_distinct("source").alias("sources"),
        F.min("price").alias("lowest_price"),
        F.max("price").alias("highest_price"),
    )
    return join_lookup(matched, masters, ["master_id"]).select(
        *_KEY, "price", *masters.columns
    )


def _infer_product_kind(title_col: str) -> Column:
    """Return the first product kind mentioned in a title, defaulting to ``device``."""
    kinds = {
        phrase: kind for kind, phrases in PRODUCT_KINDS.items() for phrase in phrases
    }
    first_match = F.regexp_extract(
        F.array_join(tokenize_title(title_col), " "), rf"\b({'|'.join(kinds)})\b", 1
    )
    kind_by_phrase = F.map_from_arrays(F.lit(list(kinds)), F.lit(list(kinds.values())))
    return F.coalesce(kind_by_phrase[first_match], F.lit("device"))


def _build_offers(catalog: DataFrame, listings: DataFrame) -> DataFrame:
    """Return one row per title and source with its latest positive price, words and ``node`` id."""
    observations = union_tables(listings, catalog.select(*_KEY, "price"))
    dated_price = F.when(
        F.col("price") > 0, F.struct("crawl_date", "listing_id", "price")
    )
    non_promo_words = tokenize_title(F.regexp_replace("name", _PROMO_PATTERN, " "))
    variant = F.array_union(
        F.filter(
            "words", lambda word: word.rlike(_VARIANT_WORD) | word.isin(*TIER_WORDS)
        ),
        F.filter(non_promo_words, lambda word: word.rlike("^[0-9]+$")),
    )
    return (
        observations.filter(F.col("name").isNotNull())
        .groupBy(*_KEY)
        .agg(F.max(dated_price)["price"].alias("price"))
        .withColumns({"node": surrogate_id(_KEY), "words": word_set("name")})
        .withColumns(
            {"kind": _infer_product_kind("name"), "variant": F.sort_array(variant)}
        )
    )


def _sum_idf_weights(tokens: Column, title_count: int) -> Column:
    return F.aggregate(
        tokens,
        F.lit(0.0),
        lambda acc, token: acc + F.log1p(title_count / token["titles"]),
    )


def _generate_candidate_pairs(
    titles: DataFrame, links: DataFrame, title_count: int
) -> DataFrame:
    """Generate candidate pairs that cover every match, directly or transitively.

    Near-duplicates (``twins``) are titles in the same block and price band that differ only in an
    equal number of unique words and still match. A band is narrower than ``_PRICE_FACTOR``, so any
    title matching one of them also matches the lowest- or highest-priced one. Only those two
    representatives go into the prefix join.
    """
    can_deduplicate = F.col("sharable") >= F.col("forth") + _ROUNDING_TOLERANCE
    dedup_key = F.struct(
        *["block", "linked", "kind", "variant", "recurring", "weight"],
        F.floor(F.log2("price")).alias("band"),
        F.when(~can_deduplicate, F.col("node")).alias("single"),
    )
    members = materialize_measured(_blocks(titles, links, title_count)).withColumn(
        "twins", dedup_key
    )
    by_price = F.struct("price", "node")
    price_extremes = members.groupBy("twins").agg(
        F.min_by("node", by_price).alias("other"),
        F.max_by("node", by_price).alias("dearest"),
    )
    members = materialize_measured(
        join_lookup(members, price_extremes, ["twins"]).drop("twins")
    )
    representatives = members.filter(
        F.col("node").isin(F.col("other"), F.col("dearest"))
    )
    return (
        union_tables(
            members.select("node", "other", "linked"),
            _join_on_prefix_keys(representatives, title_count),
        )
        .filter(F.col("node") != F.col("other"))
        .groupBy("node", "other")
        .agg(F.max("linked").alias("linked"))
    )


def _blocks(titles: DataFrame, links: DataFrame, title_count: int) -> DataFrame:
    """Assign each title to the global ``block`` and to one block per shared URL or model code.

    ``forth`` is the minimum overlap when the title has the lower ``weight`` in a pair, and ``back``
    when it has the higher. Only its ``recurring`` words, with total weight ``sharable``, appear in
    other titles.
    """
    model_codes = F.explode(
        F.filter("variant", lambda word: word.rlike(_MODEL_CODE))
    ).alias("block")
    code_blocks = titles.select("node", model_codes).withColumn(
        "block", F.xxhash64("block")
    )
    corroborated = materialize_measured(
        union_tables(
            links.withColumn("linked", F.lit(True)),
            code_blocks.withColumn("linked", F.lit(False)),
        )
    )
    shared_blocks = corroborated.groupBy("block").count().filter("count > 1")
    corroborated = join_lookup(
        corroborated, shared_blocks, ["block"], "left_semi"
    ).join(titles, "node")

    is_corroborated = F.col("block").isNotNull()
    weight = F.col("weight")
    overlap_bounds = {
        "sharable": _sum_idf_weights(F.col("recurring"), title_count),
        "forth": weight
        * F.when(is_corroborated, _CORROBORATED_SIMILARITY).otherwise(_AGREEMENT),
        "back": weight * F.when(is_corroborated, 0.0).otherwise(_AGREEMENT_BACK),
    }
    return (
        union_tables(titles.withColumn("linked", F.lit(False)), corroborated)
        .withColumn("recurring", F.filter("ranked", lambda token: token["titles"] > 1))
        .withColumn("weight", _sum_idf_weights(F.col("ranked"), title_count))
        .withColumns(overlap_bounds)
        .drop("ranked")
    )


def _generate_prefix_keys(
    members: DataFrame, title_count: int, is_lighter: bool
) -> DataFrame:
    """Generate prefix-filter join keys for each title as the lighter or heavier side of a pair.

    The overlap of two titles is at most either one's suffix weight (``rest``) from their rarest
    shared word, so only words with enough suffix weight produce a ``key``. Each key also includes
    the kind, the tiers, a weight band and one attribute of the more general variant, which the
    more specific variant must also have.
    """
    words = F.col("recurring")
    tiers = F.lit(list(TIER_WORDS))

    def with_suffix_weight(token: Column, index: Column) -> Column:
        suffix_weight = _sum_idf_weights(
            F.slice(words, index + 1, F.size(words)), title_count
        )
        return token.withField("rest", suffix_weight)

    def hash_scope(attribute: Column, lighter_is_general: bool) -> Column:
        tier = F.array_intersect("variant", tiers)
        return F.xxhash64(
            "block", "linked", "kind", tier, attribute, F.lit(lighter_is_general)
        )

    attributes = F.array_except("variant", tiers)
    unique = F.array_except(attributes, words["word"])
    shared = F.array_intersect(words["word"], attributes)
    rarest = F.coalesce(F.get(unique, 0), F.get(shared, 0), F.lit(""))
    specific_scopes = F.transform(
        F.array_append(attributes, ""), lambda attr: hash_scope(attr, not is_lighter)
    )
    min_overlap = F.col("forth" if is_lighter else "back") - _ROUNDING_TOLERANCE
    prefix = F.filter(
        F.transform(words, with_suffix_weight),
        lambda token: token["rest"] >= min_overlap,
    )
    key = F.explode(
        F.transform("scopes", lambda scope: F.xxhash64(scope, "word", "band"))
    ).alias("key")
    bounds = {
        "need": min_overlap,
        "bits": F.aggregate(words["word"], F.lit(0).cast("bigint"), _set_word_bit),
        "lightest": F.log1p(title_count / F.try_element_at(words, F.lit(-1))["titles"]),
    }
    title_cols = ["weight", "node", "linked", "sharable", *bounds]
    return (
        members.withColumn(
            "scopes", F.array_append(specific_scopes, hash_scope(rarest, is_lighter))
        )
        .withColumns(bounds)
        .select(*title_cols, "block", "scopes", F.inline(prefix))
        .withColumn("band", F.explode(_weight_bands(is_lighter)))
        .select(key, F.struct(*title_cols, "rest").alias("title"))
    )


def _weight_bands(is_lighter: bool) -> Column:
    """Return the possible weight bands of a pair's lighter title, computed from either side.

    Its weight is at least the heavier title's minimum overlap, and at most that title's suffix
    weight (``rest``) divided by ``_AGREEMENT``. URL and model code blocks use a single band because
    any weights can match there. So do words that fit in one tile, where banding would add more keys
    than it prunes pairs.
    """
    bounds = [F.col("weight")] * 2
    if not is_lighter:
        max_weight = (F.col("rest") + _ROUNDING_TOLERANCE) / _AGREEMENT
        bounds = [F.col("need"), F.least("weight", max_weight) + _ROUNDING_TOLERANCE]
    bands = F.sequence(
        *[F.floor(F.log2(bound) * _BANDS_PER_DOUBLING) for bound in bounds]
    )
    return F.when(F.isnull("block") & (F.col("titles") > _TILE_SIDE), bands).otherwise(
        F.lit([0])
    )


def _set_word_bit(bits: Column, word: Column) -> Column:
    return bits.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.hash(word))
    )


def _overlap_upper_bound(title: Column, other: Column) -> Column:
    """Return an upper bound on the overlap. Each bit missing from ``other`` is a missing word."""
    missing_bits = F.bit_count(title["bits"].bitwiseAND(F.bitwise_not(other["bits"])))
    return F.least(title["rest"], title["sharable"] - missing_bits * title["lightest"])


def _join_on_prefix_keys(members: DataFrame, title_count: int) -> DataFrame:
    """Return ``node``, ``other`` and ``linked`` for same-block pairs that may overlap enough."""
    sides = {
        side: _generate_prefix_keys(members, title_count, side == "light")
        for side in ("light", "heavy")
    }
    keys = union_tables(
        *[df.withColumn("side", F.lit(side)) for side, df in sides.items()]
    )
    keys = materialize_measured(keys)
    salt_aggs = [
        F.ceil(F.count_if(F.col("side") == side) / _TILE_SIDE).alias(side)
        for side in sides
    ]
    salt_counts = keys.groupBy("key").agg(*salt_aggs).filter("light > 0 AND heavy > 0")
    keys = materialize_measured(join_lookup(keys, salt_counts, ["key"]))

    def salt_keys(side: str, other_side: str) -> DataFrame:
        return keys.filter(F.col("side") == side).select(
            "key",
            F.pmod(F.xxhash64("title.node"), F.col(side)).alias(f"{side}_part"),
            F.explode(F.sequence(F.lit(0), F.col(other_side) - 1)).alias(
                f"{other_side}_part"
            ),
            F.col("title").alias(f"{side}_title"),
        )

    light = F.col("light_title")
    heavy = F.col("heavy_title")
    max_overlap = F.least(
        _overlap_upper_bound(light, heavy), _overlap_upper_bound(heavy, light)
    )
    return (
        salt_keys("light", "heavy")
        .join(salt_keys("heavy", "light"), ["key", "light_part", "heavy_part"])
        .filter(
            (light < heavy) & (max_overlap >= F.greatest(light["need"], heavy["need"]))
        )
        .select(light["node"], heavy["node"], light["linked"])
        .toDF("node", "other", "linked")
    )


def _filter_matching_pairs(
    candidates: DataFrame, titles: DataFrame, title_count: int
) -> DataFrame:
    """Return the candidate pairs that match, ordered as ``general`` and ``specific`` titles."""
    title_structs = titles.select(
        "node", F.struct(F.size("variant").alias("details"), *titles.columns)
    )
    pairs = candidates.join(title_structs.toDF("other", "one"), "other")
    pairs = pairs.join(title_structs.toDF("node", "two"), "node")
    ordered = {"general": F.least("one", "two"), "specific": F.greatest("one", "two")}
    general = F.col("general")
    specific = F.col("specific")

    extra_attributes = F.array_except(specific["variant"], general["variant"])
    is_subset = F.size(extra_attributes) == specific["details"] - general["details"]
    is_compatible = is_subset & ~F.arrays_overlap(
        extra_attributes, F.lit(list(TIER_WORDS))
    )
    overlap = _sum_idf_weights(
        F.array_intersect(general["ranked"], specific["ranked"]), title_count
    )
    weights = [
        _sum_idf_weights(title["ranked"], title_count) for title in (general, specific)
    ]
    light_coverage = overlap / F.least(*weights)
    heavy_coverage = overlap / F.greatest(*weights)
    prices = general["price"], specific["price"]
    has_similar_price = (
        F.coalesce(F.greatest(*prices) / F.least(*prices), F.lit(1)) <= _PRICE_FACTOR
    )
    is_corroborated = F.col("linked") | F.exists(
        general["variant"], lambda word: word.rlike(_MODEL_CODE)
    )
    is_match = (
        (general["ranked"] == specific["ranked"])
        | (is_corroborated & (light_coverage >= _CORROBORATED_SIMILARITY))
        | (
            has_similar_price
            & (light_coverage >= _AGREEMENT)
            & (heavy_coverage >= _AGREEMENT_BACK)
        )
    )
    return (
        pairs.withColumns(ordered)
        .filter((general["kind"] == specific["kind"]) & is_compatible & is_match)
        .select(general["node"], specific["node"], F.size(extra_attributes) == 0)
        .toDF("general", "specific", "same_variant")
    )


def _assign_master_products(matches: DataFrame) -> DataFrame:
    """Map ``node`` to ``root``, merging each cluster into its more specific match if unique."""
    clusters = connected_components(matches.filter("same_variant").drop("same_variant"))
    subset_matches = matches.filter("NOT same_variant")
    for side in ("general", "specific"):
        subset_matches = subset_matches.join(clusters.toDF(side, "root"), side, "left")
        subset_matches = subset_matches.withColumn(side, F.coalesce("root", side)).drop(
            "root"
        )
    unique_target = F.when(F.min("specific") == F.max("specific"), F.min("specific"))
    return connected_components(
        clusters.union(subset_matches.groupBy("general").agg(unique_target))
    )
