"""Find near-duplicate titles by exact Jaccard similarity, without comparing all pairs.

With each title's words sorted by ascending frequency, two similar titles must have overlapping
prefixes (the prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). Titles sharing two prefix words become candidates and are then compared in full.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrack.functions.numbers import floor_div
from shelftrack.functions.text import tokenize_title
from shelftrack.operators.joins import join_lookup
from shelftrack.schemas import API, WEB
from shelftrack.sources.scratch import materialize

# Longer titles would produce too many prefix word pairs, so they use single-word signatures.
_MAX_PAIRED_WORDS = 64


def word_set(title: Column | str) -> Column:
    """Return a title's distinct words as a sorted array."""
    return F.sort_array(F.array_distinct(tokenize_title(title)))


def sort_words_by_rarity(titles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys`` and ``ranked``: each title's ``words`` as ``(titles, word)``, rarest first."""
    title_words = titles.select(*keys, F.explode("words").alias("word"))
    frequencies = title_words.groupBy("word").agg(F.count("*").alias("titles"))
    ranked = F.sort_array(F.collect_list(F.struct("titles", "word"))).alias("ranked")
    return join_lookup(title_words, frequencies, ["word"]).groupBy(*keys).agg(ranked)


def pair_hashes(words: Column) -> Column:
    """Hash every two-word combination of a short array, preserving word order."""

    def hash_with_preceding(word: Column, index: Column) -> Column:
        return F.transform(
            F.slice(words, 1, index), lambda preceding: F.xxhash64(preceding, word)
        )

    return F.flatten(F.transform(words, hash_with_preceding))


def _signatures(
    max_missing_ratio: Fraction, use_pairs: Column, use_singles: Column
) -> Column:
    """Explode a word set into its prefix signatures.

    A match that lacks at most ``max_missing_ratio`` of the words must share at least one of them.
    """
    words = F.col("words")
    max_missing = floor_div(
        F.size(words) * max_missing_ratio.numerator, max_missing_ratio.denominator
    ).cast("int")
    pairs = F.when(use_pairs, pair_hashes(F.slice(words, 1, max_missing + 2)))
    singles = F.when(
        use_singles,
        F.transform(F.slice(words, 1, max_missing + 1), lambda word: F.xxhash64(word)),
    )
    return F.explode(F.flatten(F.array_compact(F.array(pairs, singles)))).alias(
        "signature"
    )


def _find_candidate_pairs(word_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs of API and web word set ids, with no false negatives.

    The smaller set of a pair determines whether word-pair or single-word signatures are used, and
    can have fewer unmatched words than the larger set.
    """
    size = F.size("words")
    is_api = F.col("source") == API
    is_pairable = size.between(2, _MAX_PAIRED_WORDS)
    can_match_pairable = size <= int(_MAX_PAIRED_WORDS / threshold)
    can_match_unpairable = ~is_pairable | (size <= int(1 / threshold))
    smaller = word_sets.select(
        F.col("set_id").alias("small_id"),
        size.alias("small"),
        is_api.alias("small_is_api"),
        _signatures((1 - threshold) / (1 + threshold), is_pairable, ~is_pairable),
    )
    larger = word_sets.select(
        F.col("set_id").alias("large_id"),
        size.alias("large"),
        (~is_api).alias("small_is_api"),
        _signatures(1 - threshold, can_match_pairable, can_match_unpairable),
    )
    small_size = F.col("small")
    large_size = F.col("large")
    ids = F.array("small_id", "large_id")
    api_web_ids = F.when(F.col("small_is_api"), ids).otherwise(F.reverse(ids))
    return (
        smaller.join(larger, ["signature", "small_is_api"])
        .filter(
            (small_size <= large_size)
            & (small_size * threshold.denominator >= large_size * threshold.numerator)
        )
        .select(api_web_ids[0].alias("api_set"), api_web_ids[1].alias("web_set"))
        .distinct()
    )


def similar_titles(
    catalog: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return all API and web product pairs whose title Jaccard similarity reaches ``threshold``."""
    api_and_web = catalog.filter(F.col("source").isin(API, WEB))
    products = materialize(
        api_and_web.select("id", "source", "price", word_set("name").alias("words"))
    )
    distinct_sets = products.groupBy("source", "words").agg(F.min("id").alias("set_id"))
    ranked = sort_words_by_rarity(distinct_sets, ["set_id", "source"])
    word_sets = materialize(
        ranked.select("set_id", "source", F.col("ranked.word").alias("words"))
    )

    pairs = _find_candidate_pairs(word_sets, threshold)
    for source in (API, WEB):
        words = word_sets.select("set_id", F.sort_array("words")).toDF(
            f"{source}_set", f"{source}_words"
        )
        pairs = pairs.join(words, f"{source}_set")
    intersection_size = F.size(F.array_intersect("api_words", "web_words"))
    union_size = F.size("api_words") + F.size("web_words") - intersection_size
    pairs = pairs.filter(
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    )
    pairs = pairs.withColumn("similarity", intersection_size / union_size)

    for source in (API, WEB):
        source_rows = products.filter(F.col("source") == source).drop("source")
        pairs = pairs.join(
            source_rows.toDF(*[f"{source}_{name}" for name in source_rows.columns]),
            f"{source}_words",
        )
    return pairs.select("api_id", "web_id", "similarity", "api_price", "web_price")
