"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrack.sources.frames import literal_table
from tests.support import data_dir, read_input_rows

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "Ünï ÇÖDÉ   no break 🙂🙂 漢字 \x00 nul\x1fbyte İ K",
    "a" * 30_000,
    "ab " * 20_000,
    "\n\n\nline\nline\n\n line\nline\r\n",
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows of ``doc_id``, ``text`` and optional ``lang`` and ``source``."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    df = literal_table(spark, padded_rows, DOCUMENT_SCHEMA)
    return df.withColumn("n_chars", F.length("text").cast("bigint"))


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple]:
    """Assign IDs to texts and add edge-case texts, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:5]], -2))
    return [*rows, rows[1], (rows[2][0], texts[3]), (None, texts[0]), (None, None)]


def with_conflicting_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with output and intermediate names; operators must tolerate them."""
    common_names = "row block to key count size weight host line word score sender owner _key".split()
    return docs.withColumns(
        {name: F.lit("mine") for name in {*common_names, *extra_names}}
    )


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}x" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(4)}"
    return " ".join(words)


def sample_documents(scale: str = "sf0.001") -> list[tuple]:
    """Return the sample corpus as ``(doc_id, text)`` tuples."""
    return [
        (row["doc_id"], row["text"])
        for row in read_input_rows(data_dir(scale), "documents")
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
