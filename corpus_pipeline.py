"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the full output of the previous stage, and the data directory.
All stages but the last preserve their input columns. Each stage's operator documents its handling
of nulls, empty texts, duplicate rows and empty tables. Extra columns pass through unchanged.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrack.llm.columns import temp_column_name, materialize
from shelftrack.llm.decontamination import find_contamination
from shelftrack.llm.jaccard_join import drop_near_duplicates
from shelftrack.llm.language_id import drop_unidentified, train_language_model
from shelftrack.llm.mixing import MixConfig, explode_mix_plan, plan_mix
from shelftrack.llm.packing import pack_documents
from shelftrack.llm.queries import read_corpus_table, rotating_weight
from shelftrack.llm.tokenizer import Tokenizer
from shelftrack.session import build_session

_OWN_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on labelled texts; drop unidentified or letter-free texts."""
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove any remaining benchmark passages from the rest."""

    def decontaminate(df: DataFrame) -> DataFrame:
        flagged_df = find_contamination(
            df, read_corpus_table(spark, sf_dir, "benchmark")
        )
        return flagged_df.filter(~F.col("contaminated")).withColumn(
            "text", F.col("clean_text")
        )

    return _apply_text_rewrite(docs, decontaminate)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of words, with one row per sampled occurrence."""
    return _apply_text_rewrite(
        docs, lambda df: explode_mix_plan(plan_mix(df, rotating_weight()))
    )


def pack_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, with repeats in different shards."""
    return pack_documents(
        docs, Tokenizer.load(), length=2048, epochs=MixConfig().max_epochs
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_text),
    ("source_mixing", mix_sources),
    ("token_packing", pack_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    # Fail fast on a missing vocabulary, rather than after four stages.
    Tokenizer.load()
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _apply_text_rewrite(
    docs: DataFrame, rewrite: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``rewrite``, restore the columns of ``docs`` and recompute ``n_chars`` if present."""
    aliases = [
        name if name in _OWN_COLUMNS else temp_column_name() for name in docs.columns
    ]
    df = rewrite(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)
    if "n_chars" in docs.columns:
        return df.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of the documents and the benchmark"
    )
    parser.add_argument(
        "--out", required=True, help="new folder for the packed sequences"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.out)
