"""Remove per-host boilerplate lines and flag short or repetitive documents.

Uses only built-in DataFrame functions, so no Python runs on executors.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrack.functions.numbers import zero_if_null
from shelftrack.llm.columns import (
    let,
    temp_column_name,
    materialize,
    with_struct_fields,
    remove_at_positions,
)
from shelftrack.llm.texts import WORD_PATTERN
from shelftrack.operators.joins import join_lookup

_SYMBOL = r"[#*$%&|<>]"
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents."""

    # Remove lines found in more than this many of a host's documents, regardless of host size.
    line_documents: int = 5
    # Optionally exempt lines found in at most this fraction of a host's documents, provided they
    # appear in no more than line_documents_anyway documents.
    line_share: float = 0.0
    line_documents_anyway: int = 1000
    # Minimum word count and maximum percentage of words in repeated trigrams, in the original text.
    min_words: int = 50
    max_repeat_percent: int = 50
    # Flag a text with removed lines as depleted if it loses more than this fraction of its
    # characters or has fewer than min_kept_chars left.
    max_removed_share: float = 0.5
    min_kept_chars: int = 200


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the ``compute_text_metrics`` fields, the text without boilerplate, and quality flags.

    Lines are compared after lowercasing, replacing numbers with 0 and normalizing whitespace. Blank
    lines are ignored. The other added columns are ``base_failed`` (original text is too short or
    repetitive), ``n_removed_lines``, ``removed_chars``, ``depleted``, ``kept`` (neither failed nor
    depleted) and ``clean_text``. Text is shuffled only if a text column is selected downstream.

    Null text has no words, fails the checks and stays null. A null host is treated as a separate
    host. Rows with the same id, host and text count as one document, even if the id is null. All
    input rows and columns are preserved, except that output columns overwrite those of the same
    name. Empty input returns an empty result. The words of a very long text are held in a single
    array on the executor heap.
    """
    join_key_col = temp_column_name()
    boilerplate_col = temp_column_name()
    doc_key = F.struct(
        "doc_id", F.xxhash64(F.col(host).isNull(), host, "text").alias("content")
    )
    boilerplate = _find_boilerplate(docs, doc_key, host, limits).toDF(
        join_key_col, boilerplate_col
    )
    with_metrics = with_struct_fields(
        docs.withColumn(join_key_col, doc_key), compute_text_metrics(F.col("text"))
    )

    word_count = F.col("n_words")
    char_count = F.col("text_chars")
    removed_positions = F.col(boilerplate_col)["lines"]
    removed_chars = zero_if_null(F.col(boilerplate_col)["chars"])
    is_repetitive = (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * word_count
    )
    base_failed = (word_count < limits.min_words) | is_repetitive
    has_insufficient_text = (removed_chars > limits.max_removed_share * char_count) | (
        char_count - removed_chars < limits.min_kept_chars
    )
    is_depleted = (removed_chars > 0) & has_insufficient_text
    clean_text = F.array_join(
        remove_at_positions(F.split("text", "\n"), removed_positions), "\n"
    )
    quality_columns = {
        "base_failed": base_failed,
        "n_removed_lines": zero_if_null(F.array_size(removed_positions)).cast("bigint"),
        "removed_chars": removed_chars,
        "depleted": is_depleted,
        "kept": ~base_failed & ~is_depleted,
        "clean_text": F.when(removed_positions.isNull(), F.col("text")).otherwise(
            clean_text
        ),
    }
    return (
        with_metrics.join(boilerplate, join_key_col, "left")
        .withColumns(quality_columns)
        .drop(join_key_col, boilerplate_col)
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of counts over the full text, all 0 for null text.

    The fields are ``text_chars``, ``n_words``, ``word_chars`` (code points within words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by a trigram that occurs more than once).
    """
    text = F.coalesce(text, F.lit(""))
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_metrics(words: Column) -> Column:
        counts = {
            "text_chars": F.length(text),
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_repeated_trigram_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), build_metrics)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Requires at least four words.

    Candidates are found cheaply by sorting integers that pack a trigram's hash and position. The
    candidates are then sorted by trigram text to rule out hash collisions.
    """
    position_mask = 2**_POSITION_BITS - 1

    def get_trigram(position: Column) -> list[Column]:
        return [words[position], words[position + 1], words[position + 2]]

    def encode_trigram(position: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(*get_trigram(position)), _POSITION_BITS
        ).bitwiseOR(position)

    def decode_trigram(code: Column) -> Column:
        position = code.bitwiseAND(position_mask).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(position)).alias("phrase"),
            position.alias("at"),
        )

    trigram_codes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), encode_trigram)
    candidates = _filter_duplicates_by_key(
        trigram_codes, lambda code: F.shiftright(code, _POSITION_BITS)
    )
    duplicates = _filter_duplicates_by_key(
        F.transform(candidates, decode_trigram), lambda trigram: trigram["phrase"]
    )
    covered_positions = F.flatten(
        F.transform(duplicates["at"], lambda i: F.array(i, i + 1, i + 2))
    )
    return F.size(F.array_distinct(covered_positions))


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose ``key`` occurs more than once. Items must sort by that key first."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        repeat_indices = F.filter(
            F.sequence(F.lit(1), F.size(sorted_items) - 1),
            lambda i: key(sorted_items[i]) == key(sorted_items[i - 1]),
        )
        duplicate_indices = F.array_distinct(
            F.flatten(F.transform(repeat_indices, lambda i: F.array(i - 1, i)))
        )
        duplicates = F.transform(duplicate_indices, lambda i: sorted_items[i])
        return F.when(F.size(sorted_items) > 1, duplicates).otherwise(F.array())

    return let(F.sort_array(items), find_adjacent_duplicates)


def _find_boilerplate(
    docs: DataFrame, doc_key: Column, host: str, limits: QualityThresholds
) -> DataFrame:
    """Return the positions and total character count of boilerplate lines per affected document."""
    collapsed_line = F.regexp_replace("line", r"\s\s+|[\x09-\x0D]", " ")
    normalized_line = F.lower(F.trim(F.regexp_replace(collapsed_line, "[0-9]+", "0")))
    lines = materialize(
        docs.select(doc_key.alias("document"), F.col(host).alias("host"), "text")
        .select(
            "document",
            "host",
            F.posexplode(F.split("text", "\n")).alias("position", "line"),
        )
        .filter(F.col("line").rlike(WORD_PATTERN))
        .withColumns({"chars": F.length("line"), "line": F.xxhash64(normalized_line)})
    )
    doc_frequency = F.col("documents")
    host_counts = lines.groupBy("host").agg(
        F.count_distinct("document").alias("host_documents")
    )
    line_counts = lines.groupBy("host", "line").agg(
        F.count_distinct("document").alias("documents")
    )
    line_counts = line_counts.filter(
        doc_frequency > min(limits.line_documents, limits.line_documents_anyway)
    )
    exceeds_host_share = doc_frequency > limits.line_share * F.col("host_documents")
    frequent_lines = join_lookup(line_counts, host_counts, ["host"])
    frequent_lines = frequent_lines.filter(
        exceeds_host_share | (doc_frequency > limits.line_documents_anyway)
    )

    matched_lines = F.collect_set(F.struct("position", "chars"))
    total_chars = F.aggregate(
        matched_lines["chars"], F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return (
        join_lookup(
            lines,
            materialize(frequent_lines.select("host", "line")),
            ["host", "line"],
            "left_semi",
        )
        .groupBy("document")
        .agg(
            F.struct(
                matched_lines["position"].alias("lines"), total_chars.alias("chars")
            )
        )
    )
