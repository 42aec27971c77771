"""Predefined corpus jobs, each applying one operator to the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding, label) and
``conversations`` (conv_id, turn, role, text). Jobs that train on documents hold out one fold and
flag its rows in ``held_out``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrack.llm.columns import in_fold, materialize
from shelftrack.llm.conversation_repair import repair_conversations
from shelftrack.llm.decontamination import find_contamination
from shelftrack.llm.embedding_dedup import find_near_duplicate_vectors
from shelftrack.llm.jaccard_join import jaccard_join
from shelftrack.llm.language_id import identify_languages, train_language_model
from shelftrack.llm.language_model import score_texts
from shelftrack.llm.mixing import plan_mix
from shelftrack.llm.packing import pack_documents, write_sequences
from shelftrack.llm.quality_rules import apply_quality_rules
from shelftrack.llm.secret_scan import BASE_RULES, BlobLedger
from shelftrack.llm.suffix_dedup import remove_duplicate_substrings
from shelftrack.llm.tokenizer import Tokenizer
from shelftrack.llm.toxicity import learn_insult_weights, score_toxicity
from shelftrack.llm.vector_codes import compress_vectors, train_codebooks
from shelftrack.operators.joins import join_lookup
from shelftrack.sources.scratch import new_scratch_path

TOXICITY_THRESHOLD = 0.7


def read_corpus_table(
    spark: SparkSession, sf_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``<table>.parquet`` file or directory under ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def rotating_weight() -> Column:
    """Return weights that cycle through 1, 2, 3 over sources in name order."""
    return F.col("source_rank") % 3 + 1


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity using insult weights trained on two of three label folds."""
    docs = read_corpus_table(spark, sf_dir)
    is_held_out = in_fold(3, 1)
    insult_weights = learn_insult_weights(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, insult_weights).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("toxic_clauses").alias("n_clauses"),
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan each document for secrets using a new ledger.

    Returns counts and a digest of the base-rule findings, plus the spans of all findings.
    """
    ledger = BlobLedger(spark, new_scratch_path(spark, "ledger"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return F.array_join(spans, ",")

    return ledger.scan(read_corpus_table(spark, sf_dir)).select(
        "doc_id",
        *[
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings that also occur in earlier documents.

    Returns removal counts and a digest of the remaining text for each document.
    """
    return remove_duplicate_substrings(
        read_corpus_table(spark, sf_dir), length=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    docs = read_corpus_table(spark, sf_dir)
    is_held_out = in_fold(4, 2)
    return identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's quality metrics and flags, using ``source`` as the host."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_quality_rules(read_corpus_table(spark, sf_dir), host="source").select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "n_removed_lines",
        "removed_chars",
        "depleted",
    )


def model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's unigram and trigram log10 probabilities.

    The models are trained on four of five folds.
    """
    return score_texts(read_corpus_table(spark, sf_dir), train=~in_fold(5, 1)).select(
        "doc_id",
        (~F.col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's word 13-gram benchmark overlap and summarize the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, sf_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=13, max_percent=5).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_hit",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, write the shard files and read them back."""
    sequences = pack_documents(
        read_corpus_table(spark, sf_dir), Tokenizer.load(), length=2048
    )
    return write_sequences(sequences, new_scratch_path(spark, "sequences"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count.

    Documents match if the Jaccard similarity of their five-word shingles is at least 80%.
    """
    docs = read_corpus_table(spark, sf_dir)
    return jaccard_join(docs, shingle_words=5, percent=80).drop("text_hash")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's allocation in a corpus-sized mix capped at three epochs."""
    mix_plan = plan_mix(read_corpus_table(spark, sf_dir), rotating_weight())
    shards = F.array_join(F.col("takes.shard").cast("array<string>"), ",").alias(
        "shards"
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", shards
    )


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compress embeddings to four-byte codes with product quantization.

    Returns each code, its quantization error, its label's total error and the codebook digest.
    """
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    codebooks = train_codebooks(vectors, parts=4, entries=256, passes=4, scale=1024)
    codes = materialize(
        compress_vectors(vectors, codebooks).select("vec_id", "label", "code", "error")
    )
    label_errors = codes.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    return join_lookup(codes, label_errors, ["label"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.digest()).alias("codebooks_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's cluster and match count at a cosine similarity threshold of 0.9."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, sf_dir, "embeddings"), cosine=0.9
    )


def repaired_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each conversation's turns after a minimum-cost repair, with its faults and edits."""
    return repair_conversations(read_corpus_table(spark, sf_dir, "conversations"))
