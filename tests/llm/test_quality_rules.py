"""Test text metrics against a brute-force reference, and per-host boilerplate line removal."""

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from shelftrack.llm import queries
from shelftrack.llm.quality_rules import QualityThresholds, apply_quality_rules
from tests.llm.brute_force import compute_text_metrics
from tests.llm.support import (
    documents,
    get_physical_plan,
    generate_text,
    sample_documents,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, data_dir, collect_sorted_tuples

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def body(seed: int, n_words: int = 60) -> str:
    """Generate digit-free text whose words are unique to the given seed."""
    text = " ".join(f"{seed}x{i}" for i in range(n_words))
    return text.translate(str.maketrans("0123456789", "abcdefghij"))


def test_metrics_match_brute_force_on_edge_cases(spark):
    texts = [
        generate_text(seed, seed, 6).replace("w3x ", "#<\n") for seed in range(1, 60)
    ]
    texts += ["a a a", "a a a a", "ab c d a bc d", generate_text(0, 150_000, 10**6)]
    rows = with_edge_case_rows(texts)
    docs_df = with_conflicting_columns(
        documents(spark, rows), "n_words", "kept", "document", "position"
    )
    result_df = apply_quality_rules(docs_df).select("doc_id", "line", *METRIC_COLUMNS)
    assert_rows_equal(
        result_df,
        [(doc_id, "mine", *compute_text_metrics(text)) for doc_id, text in rows],
    )


def test_line_frequency_counts_distinct_documents_per_host(spark):
    rows = [(i, f"{body(i)}\n\n Page  {i} of OUR site\r", None, None) for i in range(3)]
    rows += [(3, "page 0 of our site\n" * 2 + body(3), None, None)]
    rows += [(4, f"{body(4)}\npage 4 of our site", None, "elsewhere")]
    rows += [(5, "only here\n" * 9 + body(5), None, None)] * 9
    result_df = apply_quality_rules(
        documents(spark, rows), limits=QualityThresholds(line_documents=3)
    )
    expected = [(i, 1, True, f"{body(i)}\n") for i in range(3)] + [
        (3, 2, True, body(3))
    ]
    expected += [(doc_id, 0, True, text) for doc_id, text, *_ in rows[4:]]
    assert (
        collect_sorted_tuples(
            result_df, "doc_id", "n_removed_lines", "kept", "clean_text"
        )
        == expected
    )


def test_line_removal_requires_high_host_share_or_document_count(spark):
    rows = [(i, body(i) + "\nrare" * (i < 5) + "\nusual" * (i < 9)) for i in range(40)]

    def count_removed_lines(**overrides):
        result_df = apply_quality_rules(
            documents(spark, rows),
            limits=QualityThresholds(line_documents=2, **overrides),
        )
        return result_df.agg(F.sum("n_removed_lines")).first()[0]

    assert (
        count_removed_lines(line_share=0.2)
        == count_removed_lines(line_share=0.9, line_documents_anyway=5)
        == 9
    )


def test_default_line_threshold_is_independent_of_host_size(spark):
    rows = [
        (i, body(i, 3) + "\nin five" * (i < 5) + "\nin six" * (i < 6), None, host)
        for host, n_docs in [("small", 10), ("large", 2000)]
        for i in range(n_docs)
    ]
    removed_counts_df = (
        apply_quality_rules(documents(spark, rows))
        .groupBy("source")
        .sum("n_removed_lines")
    )
    assert dict(collect_sorted_tuples(removed_counts_df)) == {"small": 6, "large": 6}


def test_depleted_documents_are_rejected(spark):
    rows = [
        (i, f"{body(99, 50)}\n{body(i, n_unique_words)}")
        for i, n_unique_words in enumerate([0, 20, 90])
    ]
    result_df = apply_quality_rules(
        documents(spark, rows), limits=QualityThresholds(line_documents=2)
    )
    verdicts = collect_sorted_tuples(
        result_df, "doc_id", "base_failed", "depleted", "kept"
    )
    assert verdicts == [
        (0, False, True, False),
        (1, False, True, False),
        (2, False, False, True),
    ]


def compute_reference_verdicts(rows):
    """Yield (doc_id, n_removed_lines, kept, clean_text) per row, using the default thresholds."""

    def normalise_line(line):
        return re.sub("[0-9]+", "0", " ".join(re.findall(r"[^ \t-\r]+", line))).lower()

    docs_by_host_line = defaultdict(set)
    for doc_id, text, _, host in rows:
        for line in filter(None, map(normalise_line, (text or "").split("\n"))):
            docs_by_host_line[host, line].add((doc_id, text))
    for doc_id, text, _, host in rows:
        kept_lines, removed_lines = [], []
        for line in (text or "").split("\n"):
            (
                removed_lines
                if len(docs_by_host_line[host, normalise_line(line)]) > 5
                else kept_lines
            ).append(line)
        (n_words, *_, n_repeat_words), removed_chars = compute_text_metrics(text), sum(
            map(len, removed_lines)
        )
        depleted = removed_chars and (
            2 * removed_chars > len(text) or len(text) - removed_chars < 200
        )
        kept = n_words >= 50 and 2 * n_repeat_words <= n_words and not depleted
        yield doc_id, len(removed_lines), kept, text and "\n".join(kept_lines)


def test_verdicts_match_reference_implementation(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(300):
        shared_lines = [
            body(1000 + i, 3 * i) for i in rng.choices(range(40), k=rng.randrange(4))
        ]
        lines = [
            f" {rng.choice([line, line.upper()])}\t {doc_id} " for line in shared_lines
        ]
        lines += [body(doc_id, rng.randrange(120)), " \r"]
        text = "\n".join(rng.sample(lines, len(lines)))
        rows.append(
            (doc_id, text, None, rng.choice(["hot", "hot", "hot", "small", None]))
        )
    rows += [
        *[rows[0]] * 9,
        (None, *rows[1][1:]),
        (300, None, None, "hot"),
        (301, "", None, None),
    ]
    expected = list(compute_reference_verdicts(rows))
    assert len({(n_removed > 0, kept) for _, n_removed, kept, _ in expected}) == 4
    result_df = apply_quality_rules(documents(spark, rows))
    assert_rows_equal(
        result_df.select("doc_id", "n_removed_lines", "kept", "clean_text"), expected
    )


def test_handles_null_text_and_empty_input(spark):
    result_df = apply_quality_rules(documents(spark, [(1, None)]))
    assert collect_sorted_tuples(result_df, "base_failed", "kept", "clean_text") == [
        (True, False, None)
    ]
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_quality_query_on_sample_corpus_uses_no_python_udfs(spark):
    verdicts_df = queries.quality_verdicts(spark, data_dir("sf0.001"))
    assert not re.search("Python|Pandas|Arrow|RDD", get_physical_plan(verdicts_df))
    rows = [
        (doc_id, *compute_text_metrics(text)) for doc_id, text in sample_documents()
    ]
    expected = [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in rows]
    assert_rows_equal(
        verdicts_df.select("doc_id", *METRIC_COLUMNS, "base_failed"), expected
    )
    outcomes = collect_sorted_tuples(verdicts_df, "base_failed", "kept")
    assert (True, True) not in outcomes and outcomes.count((False, True)) > 0.7 * len(
        rows
    )
