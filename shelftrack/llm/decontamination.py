"""Detect and remove benchmark passages in training texts using a suffix automaton of the benchmark.

Each text streams through the automaton, which tracks the longest benchmark passage ending at each
word. A passage is a *hit* when it reaches the length threshold or covers an entire benchmark item.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrack.llm.columns import (
    arrow_schema,
    temp_column_name,
    materialize,
    make_text_udf,
    text_slices,
    with_struct_fields,
    remove_at_positions,
)
from shelftrack.llm.suffix_automaton import SuffixAutomaton
from shelftrack.llm.texts import Texts, byte_class
from shelftrack.llm.window_screen import build_bloom_filter, extract_windows
from shelftrack.operators.joins import join_lookup

# Every ASCII character other than letters and digits separates words.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"
_WORD_BYTES = byte_class(_WORD)
_PADDED_WORD = f"[{_SEPARATORS}]*{_WORD}[{_SEPARATORS}]*"

_MATCHES_SCHEMA = (
    "n_words bigint, hit_words array<int>, items array<string>, longest_hit bigint"
)
_TASK_BYTES = 2**25


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_percent: int = 5,
    automaton_bytes: int = 2**20,
    bloom_filter_bytes: int = 2**26,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark`` (``item_id`` and ``text`` rows).

    Matching ignores ASCII case. A word is a hit if it is part of a passage that matches ``window``
    consecutive words of an item, or all words of a shorter item. The added columns are ``n_words``,
    ``hit_words`` (zero-based positions), ``n_hit``, ``items`` (ids, sorted as strings),
    ``longest_hit`` (in words), ``contaminated`` (at least ``max_percent`` of the words are hits)
    and ``clean_text`` (the text with the hit words removed).

    Each automaton indexes about ``automaton_bytes`` of the benchmark and needs 100 times that in
    memory. A benchmark within that size is shipped in the task closure. A larger one is hash
    partitioned, and the executors build an automaton for each partition. A Bloom filter of at most
    ``bloom_filter_bytes`` selects candidate texts with no false negatives, and each distinct
    candidate is routed to the partitions it shares a window with. The documents are scanned twice,
    and the number of jobs does not depend on the number of partitions. Texts are never split across
    tasks, so a very long text needs memory in proportion to its length.

    Null texts have no words. Items that share an id count as one, and a null id is reported as the
    empty string. All documents, including duplicates, are kept with their columns; columns with the
    same name as an output column are overwritten. An empty benchmark produces no hits, and empty
    ``docs`` produces no rows.
    """
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text"
    )
    items = items.toDF("item_id", "text").filter(F.col("text").isNotNull()).distinct()
    benchmark_bytes = items.agg(
        F.sum(F.octet_length("text") + F.octet_length("item_id"))
    ).first()[0]
    num_partitions = math.ceil((benchmark_bytes or 1) / automaton_bytes)
    matcher = _Matcher(items.collect() if num_partitions == 1 else [], window)
    annotated_docs = with_struct_fields(
        docs, make_text_udf(matcher.read, _MATCHES_SCHEMA)("text")
    )
    if num_partitions > 1:
        partitioned_items = materialize(
            items.withColumn(
                "part", F.pmod(F.xxhash64("item_id", "text"), num_partitions)
            )
        )
        routed_texts = _route_texts_to_partitions(
            docs,
            partitioned_items,
            window,
            min(benchmark_bytes, bloom_filter_bytes // 8),
        )
        annotated_docs = _join_matches(
            annotated_docs, _match_partitions(routed_texts, partitioned_items, window)
        )

    n_hit = F.size("hit_words").cast("bigint")
    padded_words = F.regexp_extract_all("text", F.lit(_PADDED_WORD), 0)
    clean_text = F.array_join(remove_at_positions(padded_words, F.col("hit_words")), "")
    result_cols = {
        "n_hit": n_hit,
        "contaminated": (n_hit > 0) & (100 * n_hit >= max_percent * F.col("n_words")),
        "clean_text": F.when(n_hit > 0, clean_text).otherwise(F.col("text")),
    }
    return annotated_docs.withColumns(result_cols)


def _content_hash() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def _route_texts_to_partitions(
    docs: DataFrame, items: DataFrame, window: int, num_cells: int
) -> DataFrame:
    """Return one row per distinct ``text`` and candidate ``part``, with its ``content`` hash."""
    windows = materialize(
        extract_windows(items.select("part", "text"), window, _WORD_BYTES, num_cells)
    )
    hashes = (
        build_bloom_filter(windows, _WORD_BYTES, num_cells)
        .suspects("text")
        .alias("hashes")
    )
    filtered_docs = docs.select("text", hashes).filter(F.size("hashes") > 0)
    candidates = materialize(
        filtered_docs.withColumn("content", _content_hash()).dropDuplicates(["content"])
    )
    candidate_hashes = candidates.select("content", F.explode("hashes").alias("hash"))
    routes = join_lookup(
        candidate_hashes, windows.select("hash", "part").distinct(), ["hash"]
    )
    return materialize(
        join_lookup(
            routes.drop("hash").distinct(), candidates.drop("hashes"), ["content"]
        )
    )


def _match_partitions(
    routed_texts: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    """Match each text against its candidate benchmark partitions.

    Partitions that receive a large volume of text are salted to spread them across several tasks.
    """
    schema_ddl = f"content string, {_MATCHES_SCHEMA}"
    schema = arrow_schema(schema_ddl)

    def match_group(texts: pa.Table, partition_items: pa.Table) -> pa.Table:
        matcher = _Matcher(
            zip(
                partition_items["item_id"].to_pylist(),
                partition_items["text"].to_pylist(),
            ),
            window,
        )
        batches = (texts[row_slice] for row_slice in text_slices(texts["text"]))
        results = [
            {"content": batch["content"], **matcher.read(batch["text"])}
            for batch in batches
        ]
        return pa.concat_tables(
            [schema.empty_table(), *[pa.table(result, schema) for result in results]]
        )

    num_salts = F.ceil(F.sum(F.octet_length("text")) / _TASK_BYTES).alias("shares")
    salt_counts = materialize(routed_texts.groupBy("part").agg(num_salts))
    salt = F.pmod(F.xxhash64("content"), "shares")
    all_salts = F.expr("sequence(0, shares - 1)")
    salted_texts = routed_texts.join(salt_counts, "part").select(
        "part", salt.alias("share"), "content", "text"
    )
    replicated_items = (
        items.join(salt_counts, "part")
        .withColumn("share", F.explode(all_salts))
        .drop("shares")
    )
    groups = [df.groupBy("part", "share") for df in (salted_texts, replicated_items)]
    return groups[0].cogroup(groups[1]).applyInArrow(match_group, schema_ddl)


def _join_matches(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Merge hits across benchmark partitions and join them to the documents by content hash."""
    join_key = temp_column_name()
    hits_col = temp_column_name()
    aggregations = {
        name: F.sort_array(F.array_distinct(F.flatten(F.collect_set(name))))
        for name in ("hit_words", "items")
    }
    aggregations["longest_hit"] = F.max("longest_hit")
    hits_struct = F.struct(*[value.alias(name) for name, value in aggregations.items()])
    hits_by_content = materialize(
        hits.groupBy(F.col("content").alias(join_key)).agg(hits_struct.alias(hits_col))
    )
    joined = docs.withColumn(join_key, _content_hash()).join(
        hits_by_content, join_key, "left"
    )
    return joined.withColumns(
        {name: F.coalesce(F.col(hits_col)[name], name) for name in aggregations}
    ).drop(join_key, hits_col)


class _Matcher:
    """A suffix automaton over benchmark items, with each item's windows indexed by state."""

    def __init__(self, items: Iterable[tuple[str, str]], window: int):
        word_to_id: dict[bytes, int] = {}
        sequences = []
        for item_id, text in items:
            if words := re.findall(_WORD.encode(), text.encode().lower()):
                sequences.append(
                    (
                        item_id,
                        [
                            word_to_id.setdefault(word, len(word_to_id))
                            for word in words
                        ],
                    )
                )
        self.vocabulary = pa.array(list(word_to_id), pa.large_binary())
        self.automaton = SuffixAutomaton(words for _, words in sequences)
        self.shortest = min([window, *(len(words) for _, words in sequences)])

        self.windows = defaultdict(lambda: defaultdict(set))
        for item_id, words in sequences:
            width = min(window, len(words))
            for state in self.automaton.windows(words, width):
                self.windows[state][width].add(item_id)

        # Map each state to the nearest state on its suffix link chain with a window, or 0 if none.
        lengths = self.automaton.lengths
        links = self.automaton.links
        self.nearest = [0] * len(links)
        for state in sorted(range(1, len(links)), key=lengths.__getitem__):
            self.nearest[state] = (
                state if state in self.windows else self.nearest[links[state]]
            )

    def read(self, column: pa.Array) -> dict:
        """Match a batch of texts and return the columns of ``_MATCHES_SCHEMA``."""
        texts = Texts.of(column).lower()
        words = texts.words(_WORD_BYTES)
        word_ids = pc.index_in(texts.spans(words.starts, words.ends), self.vocabulary)
        word_ids = word_ids.fill_null(-1).to_numpy()
        hit_mask = np.zeros(len(word_ids), bool)
        longest_hits = [0] * len(texts)
        items_by_row = defaultdict(set)
        for row, start, end in self._stretches(word_ids, words.offsets):
            for hit_end, length, width, item_ids in self._hits(
                word_ids[start:end].tolist(), start
            ):
                hit_mask[hit_end - width : hit_end] = True
                longest_hits[row] = max(longest_hits[row], length)
                items_by_row[row] |= item_ids
        positions = np.flatnonzero(hit_mask)
        offsets = np.searchsorted(positions, words.offsets)
        positions -= np.repeat(words.offsets[:-1], np.diff(offsets))
        return {
            "n_words": np.diff(words.offsets),
            "hit_words": pa.ListArray.from_arrays(offsets, positions.astype(np.int32)),
            "items": [sorted(items_by_row.get(row, ())) for row in range(len(texts))],
            "longest_hit": longest_hits,
        }

    def _stretches(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return (row, start, end) for each run of in-vocabulary words long enough for a window.

        An out-of-vocabulary word resets the automaton, so no hit can occur outside these runs.
        """
        oov_positions = np.flatnonzero(word_ids < 0)
        starts = np.sort(np.concatenate([offsets[:-1], oov_positions + 1]))
        ends = np.sort(np.concatenate([offsets[1:], oov_positions]))
        fits_window = ends - starts >= self.shortest
        rows = np.searchsorted(offsets, starts[fits_window], "right") - 1
        return zip(
            rows.tolist(), starts[fits_window].tolist(), ends[fits_window].tolist()
        )

    def _hits(
        self, word_ids: list[int], start: int
    ) -> Iterator[tuple[int, int, int, set[str]]]:
        """Yield (exclusive end, longest match length, width, item ids) for each matched window."""
        for end, (state, length) in enumerate(
            self.automaton.matches(word_ids), start + 1
        ):
            while state := self.nearest[state]:
                for width, item_ids in self.windows[state].items():
                    if width <= length:
                        yield end, length, width, item_ids
                state = self.automaton.links[state]
