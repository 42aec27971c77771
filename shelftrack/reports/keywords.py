"""Reports that help analysts tune the brand keyword rules."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrack.functions.text import tokenize_title
from shelftrack.rules import BRAND_RULES, UNKNOWN_BRAND, KeywordRules

_WORD_CHARACTER = r"[\p{L}\p{M}\p{Nd}]"


def _contains_whole_keyword(title: Column, keywords: Iterable[str]) -> Column:
    """Check whether the title contains any of the keywords as a whole word."""
    keyword_pattern = "|".join(map(re.escape, keywords))
    if not keyword_pattern:
        return F.lit(False)
    return title.rlike(
        f"(?<!{_WORD_CHARACTER})(?:{keyword_pattern})(?!{_WORD_CHARACTER})"
    )


def brand_keyword_misfires(
    catalog: DataFrame, rules: KeywordRules = BRAND_RULES
) -> DataFrame:
    """Count potential false positives for each keyword that assigns a brand.

    ``inside_word`` counts titles with no whole-word match for any keyword of the assigned brand.
    ``shadowing`` counts titles with a whole-word match for a brand later in the rule order.
    """
    title = F.col("title")
    match_exprs = [
        F.when(title.contains(keyword), F.lit([brand, keyword]))
        for brand, keywords in rules.items()
        for keyword in keywords
    ]
    tagged = catalog.select(F.lower("name").alias("title")).withColumn(
        "decision", F.coalesce(*match_exprs)
    )

    assigned_brand = F.col("decision")[0]
    keyword_lists = list(rules.values())
    whole_word_checks, shadowing_checks = [], []
    for index, brand in enumerate(rules):
        later_keywords = [
            keyword for keywords in keyword_lists[index + 1 :] for keyword in keywords
        ]
        whole_word_checks.append(
            F.when(
                assigned_brand == brand,
                _contains_whole_keyword(title, keyword_lists[index]),
            )
        )
        shadowing_checks.append(
            F.when(
                assigned_brand == brand, _contains_whole_keyword(title, later_keywords)
            )
        )
    counts = tagged.groupBy(
        assigned_brand.alias("brand"), F.col("decision")[1].alias("keyword")
    ).agg(
        F.count("decision").alias("products"),
        F.count_if(~F.coalesce(*whole_word_checks)).alias("inside_word"),
        F.count_if(F.coalesce(*shadowing_checks)).alias("shadowing"),
    )
    return counts.filter(F.col("products") > 0)


def unknown_brand_words(catalog: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top title words by unbranded count, where at least 75% of matches are unbranded."""
    words = F.filter(
        F.array_distinct(tokenize_title("name")), lambda word: word.rlike("^[a-z]{3,}$")
    )
    is_unbranded = F.coalesce("brand", F.lit(UNKNOWN_BRAND)) == UNKNOWN_BRAND
    product_count = F.col("products")
    unbranded_count = F.col("unbranded")
    top_words = (
        catalog.select("brand", F.explode(words).alias("word"))
        .groupBy("word")
        .agg(
            F.count("*").alias("products"), F.count_if(is_unbranded).alias("unbranded")
        )
        .filter((unbranded_count >= 2) & (4 * unbranded_count >= 3 * product_count))
        .orderBy(F.desc("unbranded"), "word")
        .limit(limit)
    )
    ranking = F.sort_array(
        F.collect_list(
            F.struct(-unbranded_count, "word", product_count, unbranded_count)
        )
    )
    ranked = top_words.agg(ranking.alias("words")).select(
        F.posexplode("words").alias("index", "entry")
    )
    return ranked.select("index", "entry.*").select(
        "word",
        (F.col("index") + 1).alias("word_rank"),
        product_count,
        unbranded_count,
        (unbranded_count / product_count).alias("unbranded_share"),
    )
