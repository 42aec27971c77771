"""Repair conversation structure with minimum-cost edits and report data quality metrics.

Fault detection and output assembly use built-in Spark functions; the edit search only receives a
two-character code per turn. Conversations too long for one task are split into chunks. Each chunk
is solved for every pair of start and end states, and the same search then merges the chunks in a
tree reduction.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrack.functions.numbers import floor_div
from shelftrack.llm import edit_search
from shelftrack.llm.columns import arrow_schema, let, limit_arrow_batches, materialize
from shelftrack.llm.edit_search import EMPTY, DIALOGUE_STATES, EditCosts, Move, Step
from shelftrack.operators.joins import join_lookup
from shelftrack.operators.ordered import running, with_range_blocks

FAULTS = ("blank", "duplicate", "truncated")
REPAIR_METRICS = ("gaps", *FAULTS, "illegal", "cost")

_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_STEP_TYPE = "array<array<struct<audit:string,cost:bigint,state:int>>>"
_PLAN_TYPE = (
    "struct<cost:bigint,audit:string,sources:array<struct<place:int,role:string>>>"
)
_FIRST_LABEL = ord("0")


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    whole_turns: int = 512,
    piece_turns: int = 32,
) -> DataFrame:
    """Repair each ``conv_id`` into an optional system turn followed by user-assistant pairs.

    Rows are ordered by ``turn`` (nulls first), ``role`` and ``text``. Each row is assigned the
    first fault that applies: blank; duplicate, if an earlier row has the same role and text; or
    truncated, if it lacks terminal punctuation. Blank and duplicate rows are always deleted. Roles
    are compared by their first letter.

    Conversations of up to ``whole_turns`` rows produce one output row, with ``whole`` set to true.
    Longer ones produce one row per chunk of ``piece_turns`` rows, indexed by ``piece``. Chunking
    does not affect the repair. Each output row holds the full text of its turns, so lower both
    limits for very long texts.

    - ``turns``: the repaired turns. Inserted turns have empty text and a null ``turn``.
    - ``audit``, ``cost``: the minimum-cost edits, one letter each, and their total cost. Ties go to
      the lexicographically smallest audit string.
    - ``blank``, ``duplicate``, ``truncated``: the number of input rows with each fault.
    - ``gaps``, ``illegal``: counts of skipped turn numbers and invalid role transitions.

    Null text is treated as blank, and a null role as unknown. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input returns an empty result.
    """
    if piece_turns < 2:
        raise ValueError("piece_turns must be at least 2")
    limit_arrow_batches()
    string_cols = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    rows = turns.select("conv_id", F.col("turn").cast("bigint"), *string_cols)
    long_conversations = (
        rows.groupBy("conv_id").count().filter(F.col("count") > whole_turns)
    )
    max_turns = long_conversations.agg(F.max("count")).first()[0]
    if not max_turns:
        return _repair_chunks(_build_single_chunks(rows), costs)
    with_counts = join_lookup(
        rows, materialize(long_conversations), ["conv_id"], "left"
    )
    chunks = materialize(
        _split_into_chunks(with_counts.filter(F.isnotnull("count")), piece_turns)
    )
    with_states = chunks.join(
        _resolve_boundary_states(chunks, costs, piece_turns, max_turns),
        ["conversation", "piece"],
    )
    repaired_short = _repair_chunks(
        _build_single_chunks(with_counts.filter(F.isnull("count"))), costs
    )
    return repaired_short.union(
        _repair_chunks(with_states.withColumn("whole", F.lit(False)), costs)
    )


def build_repair_report(chunks: DataFrame) -> DataFrame:
    """Aggregate ``repair_conversations`` output into metrics and an ``audit`` per conversation.

    ``repaired_sha256`` is the digest of the repaired turns, formatted as ``role:text`` and joined
    by newlines. Partial digests cannot be merged, so the chunks of a long conversation stream
    through one task, which keeps only the current batch and the audit string in memory.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
    )
    transcript = F.array_join(lines, "\n").alias("script")
    chunk_reports = chunks.select(
        "conv_id", *REPAIR_METRICS, "audit", transcript, "piece", "whole"
    )
    unchunked = chunk_reports.filter("whole").withColumn(
        "repaired_sha256", F.sha2("script", 256)
    )
    unchunked = unchunked.drop("script", "piece", "whole")
    schema = arrow_schema(unchunked.schema.toDDL())

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_chunks in groupby(rows, lambda row: row["conv_id"]):
            totals, audits, digest, separator = (
                dict.fromkeys(REPAIR_METRICS, 0),
                [],
                sha256(),
                b"",
            )
            for chunk in conv_chunks:
                totals = {name: total + chunk[name] for name, total in totals.items()}
                audits.append(chunk["audit"])
                if chunk["script"]:
                    digest.update(separator + chunk["script"].encode())
                    separator = b"\n"
            values = [conv_id, *totals.values(), "".join(audits), digest.hexdigest()]
            yield pa.record_batch([[value] for value in values], schema=schema)

    chunked = (
        chunk_reports.filter("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
    )
    return unchunked.union(chunked.mapInArrow(merge_chunks, unchunked.schema))


def _make_elementwise_udf(
    function: Callable, return_type: str
) -> Callable[[Column], Column]:
    """Wrap ``function`` in an element-wise Arrow UDF returning the SQL type ``return_type``."""
    arrow_type = arrow_schema(f"value {return_type}").types[0]

    @F.arrow_udf(return_type)
    def apply(values: pa.Array) -> pa.Array:
        return pa.array(map(function, values.to_pylist()), arrow_type)

    return apply.asNondeterministic()


def _classify_turn(
    turn: Column, role: Column, text: Column, is_duplicate: Column
) -> Column:
    """Return a struct of the turn's fields and its fault, which is null for a valid turn."""
    last_char = F.right(F.rtrim(text, F.lit(_WHITESPACE)), F.lit(1))
    blank, duplicate, truncated = FAULTS
    fault = F.when(last_char == "", blank).when(is_duplicate, duplicate)
    fault = fault.when(~last_char.isin(*_SENTENCE_ENDS), truncated)
    fields = {"turn": turn, "role": role, "text": text, "fault": fault}
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _build_single_chunks(rows: DataFrame) -> DataFrame:
    """Collect each conversation into one chunk that starts in ``EMPTY`` and may end in any state."""
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
        "given"
    )

    def classify_rows(dedup_keys: Column) -> Column:
        def classify_row(row: Column, index: Column) -> Column:
            is_duplicate = F.array_position(dedup_keys, dedup_keys[index]) <= index
            return _classify_turn(row["turn"], row["role"], row["text"], is_duplicate)

        return F.transform("given", classify_row)

    # Few rows in an input partition share a conversation, so map-side aggregation would not help.
    return (
        rows.repartition("conv_id")
        .groupBy("conv_id")
        .agg(sorted_turns)
        .select(
            "conv_id",
            F.lit(0).cast("bigint").alias("piece"),
            F.lit(True).alias("whole"),
            let(F.arrays_zip("given.role", "given.text"), classify_rows).alias("rows"),
            F.lit(None).cast("struct<turn:bigint,role:string>").alias("before"),
            F.lit(EMPTY).alias("start"),
            F.lit(None).cast("int").alias("end"),
        )
    )


def _split_into_chunks(rows: DataFrame, chunk_size: int) -> DataFrame:
    """Split long conversations into chunks of ``chunk_size`` rows.

    ``before`` holds the turn number and role of the row preceding each chunk.
    """
    sort_cols = ["turn", "role", "text"]
    distinct_rows = rows.groupBy("conv_id", *sort_cols).agg(
        F.count("*").alias("copies")
    )
    blocks = with_range_blocks(distinct_rows, ["conv_id", *sort_cols])
    blocks = blocks.withColumn("row", F.struct("turn", "role"))
    indexed = running(
        blocks, ["conv_id"], F.col("block"), sort_cols, sums=["copies"], maxima=["row"]
    )
    indexed = materialize(
        indexed.withColumn("said", F.struct("conv_id", "role", F.sha2("text", 256)))
    )
    first_occurrences = indexed.groupBy("said").agg(
        F.min("copies_before").alias("first_said")
    )

    position = F.col("place")
    chunk_id = F.col("piece")
    first = F.col("copies_before")
    last = F.col("copies_before") + F.col("copies") - 1
    positions = F.sequence(
        F.greatest(first, chunk_id * chunk_size),
        F.least(last, chunk_id * chunk_size + chunk_size - 1),
    )
    row = _classify_turn(
        F.col("turn"), F.col("role"), F.col("text"), position > F.col("first_said")
    )
    prev_row = F.when(position == first, F.col("row_before")).otherwise(F.col("row"))
    return (
        join_lookup(indexed, first_occurrences, ["said"])
        .withColumn(
            "piece",
            F.explode(
                F.sequence(floor_div(first, chunk_size), floor_div(last, chunk_size))
            ),
        )
        .repartition("conv_id", "piece")
        .withColumn("place", F.explode(positions))
        .groupBy("conv_id", "piece")
        .agg(
            F.sort_array(F.collect_list(F.struct(position, row.alias("row"))))[
                "row"
            ].alias("rows"),
            F.min_by(prev_row, position).alias("before"),
        )
        .withColumn("conversation", F.struct("conv_id"))
    )


def _encode_roles_and_faults() -> Column:
    """Encode a chunk for the edit search as the first letters of each row's role and fault."""

    def encode_row(row: Column) -> Column:
        role, fault = (F.substring(row[name], 1, 1) for name in ("role", "fault"))
        return F.concat(
            F.when(role.isin(*"sua"), role).otherwise("?"), F.nvl(fault, F.lit("-"))
        )

    return F.array_join(F.transform("rows", encode_row), "").alias("marks")


def _make_step_decoder(costs: EditCosts) -> Callable[[str], list[Step]]:
    steps_by_code = {
        role_initial
        + (fault or "-")[0]: edit_search.build_turn_step(role_initial, fault, costs)
        for role_initial, fault in product("sua?", (None, *FAULTS))
    }
    return lambda encoded: [
        steps_by_code[encoded[i : i + 2]] for i in range(0, len(encoded), 2)
    ]


def _resolve_boundary_states(
    chunks: DataFrame, costs: EditCosts, fan_in: int, max_turns: int
) -> DataFrame:
    """Return each chunk's start and end states in the optimal repair of its conversation.

    During the tree reduction, audit strings hold one character per chunk. The character packs the
    rank of the chunk's own audit into its high bits, which preserves the sort order, and the two
    states into its low bits.
    """
    decode_steps = _make_step_decoder(costs)
    num_states = len(DIALOGUE_STATES)

    def compose_chunk(encoded: str) -> Step:
        def encode_move(move: Move, start: int, rank: int) -> Move:
            label = (rank * num_states + start) * num_states + move.state
            return move._replace(audit=chr(_FIRST_LABEL + label))

        return [
            [encode_move(move, start, rank) for rank, move in enumerate(moves)]
            for start, moves in enumerate(
                edit_search.compose_steps(decode_steps(encoded))
            )
        ]

    def compose_span(span: list) -> Step:
        return edit_search.compose_steps(
            [[[Move(**move) for move in moves] for moves in step] for step in span]
        )

    step = _make_elementwise_udf(compose_chunk, _STEP_TYPE)(
        _encode_roles_and_faults()
    ).alias("step")
    spans = chunks.select("conversation", "piece", step)
    turns_per_span = fan_in
    while turns_per_span < max_turns:
        sorted_steps = F.sort_array(F.collect_list(F.struct("piece", "step")))[
            "step"
        ].alias("steps")
        groups = spans.groupBy(
            "conversation", floor_div(F.col("piece"), fan_in).alias("piece")
        )
        spans = groups.agg(sorted_steps).withColumn(
            "step", _make_elementwise_udf(compose_span, _STEP_TYPE)("steps")
        )
        turns_per_span *= fan_in

    closing_costs = F.lit([cost for cost, _ in edit_search.closings(costs).values()])

    def add_closing_cost(move: Column) -> Column:
        return F.struct(
            move["cost"] + closing_costs[move["state"]], move["audit"].alias("audit")
        )

    audit = F.array_min(F.transform(F.col("step")[EMPTY], add_closing_cost))["audit"]
    best_paths = spans.select(
        "conversation", F.length(audit).alias("count"), audit.alias("audit")
    )
    chunk_labels = best_paths.select(
        "conversation", "count", F.posexplode(F.split("audit", ""))
    )
    label = F.ascii("col") - _FIRST_LABEL
    return chunk_labels.select(
        "conversation",
        F.col("pos").cast("bigint").alias("piece"),
        (floor_div(label, num_states) % num_states).cast("int").alias("start"),
        F.when(F.col("pos") < F.col("count") - 1, label % num_states).alias("end"),
    )


def _repair_chunks(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Repair each chunk with the minimum-cost edits from its ``start`` state to its ``end`` state.

    A null ``end`` means that the chunk must finish the conversation in a valid state.
    """
    decode_steps = _make_step_decoder(costs)
    plan_type = arrow_schema(f"plan {_PLAN_TYPE}").types[0]

    def search(encoded: str, start: int, end: int | None) -> tuple:
        steps = decode_steps(encoded)
        end_states = edit_search.closings(costs) if end is None else {end: (0, "")}
        cost, audit = edit_search.find_min_cost_path(
            steps, start, end_states, edit_search.compute_suffix_bounds(steps)
        )
        return cost, audit, list(edit_search.replay_edits(audit, encoded[::2], start))

    @F.arrow_udf(_PLAN_TYPE)
    def plan_repairs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_search = lru_cache(2**12)(search)
        for batch in batches:
            yield pa.array(
                map(cached_search, *[field.to_pylist() for field in batch.flatten()]),
                plan_type,
            )

    def build_repaired_turn(source: Column) -> Column:
        row = F.get("rows", source["place"])
        role = F.coalesce(source["role"], row["role"])
        text = F.coalesce(row["text"], F.lit(""))
        return F.struct(
            row["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    def sum_adjacent_pairs(
        field: str, metric_fn: Callable[[Column, Column], Column]
    ) -> Column:
        values = F.col("rows")[field]
        pair_metrics = F.zip_with(
            F.array_prepend(values, F.col("before")[field]), values, metric_fn
        )
        return F.aggregate(
            F.array_compact(pair_metrics),
            F.lit(0).cast("bigint"),
            lambda acc, x: acc + x,
        )

    def is_invalid_transition(prev_role: Column, role: Column) -> Column:
        transition = F.concat(F.substring(prev_role, 1, 1), F.substring(role, 1, 1))
        return (~transition.isin(*_VALID_ROLE_TRANSITIONS)).cast("int")

    def count_faults(fault: str) -> Column:
        return (
            F.size(F.filter("rows.fault", lambda x: x == fault))
            .cast("bigint")
            .alias(fault)
        )

    search_args = F.struct(_encode_roles_and_faults(), "start", "end")
    return chunks.withColumn("plan", plan_repairs(search_args)).select(
        "conv_id",
        "piece",
        "whole",
        sum_adjacent_pairs(
            "turn", lambda prev, curr: F.greatest(curr - prev - 1, F.lit(0))
        ).alias("gaps"),
        *map(count_faults, FAULTS),
        sum_adjacent_pairs("role", is_invalid_transition).alias("illegal"),
        "plan.cost",
        "plan.audit",
        F.transform("plan.sources", build_repaired_turn).alias("turns"),
    )
