"""Score text toxicity with the clause grammar, and learn insult weights from labelled texts."""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrack.llm import arrays
from shelftrack.llm.columns import materialize, make_text_udf, with_struct_fields
from shelftrack.llm.texts import Texts, WordSpans, byte_class
from shelftrack.llm.toxic_grammar import (
    CUE_WORDS,
    Cue,
    compile_grammar,
    find_abusive_clauses,
)
from shelftrack.operators.joins import join_lookup

_WORD_BYTES = byte_class(r"[a-z0-9'\x80-\xff]")
_PUNCTUATION_BYTES = byte_class(r"[.!?\n,;]")
_NON_WORD_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"

# Odds ratio of the toxic label when a text contains an insult.
_INSULT_ODDS = 100.0
# Prior log-odds that a word is an insult, for words in and not in the built-in lexicon.
_LISTED_PRIOR, _UNLISTED_PRIOR = 4.0, -8.5
# Prior log-odds that a stem is insulting, and that a word with such a stem is an insult.
_STEM_PRIOR, _FORM_PRIOR = -10.0, 0.0
_STEM_CHARS = 5
# Toxic texts with more distinct words than this contribute proportionally less to each stem.
_ATTRIBUTION_WORDS = 100
_MIN_WEIGHT = 0.02
_UNDILUTED_WORDS = 500


def learn_insult_weights(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> dict[str, float]:
    """Estimate the probability that a word is an insult, for likely and built-in insults.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Training uses a deterministic sample of up to
    ``max_examples`` labels and returns every likely insult in it. A word is counted once per
    distinct pair of neighbours, so duplicate and near-duplicate texts add no evidence. Words that
    share a five-character prefix pool their evidence, so each inflected form of an insult needs
    fewer labels; a form that appears in non-toxic texts keeps a low weight.

    Rows with a null id, label or text are ignored, and conflicting labels resolve to 1. The result
    is empty unless both classes are present.
    """
    sample = materialize(
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    base_rate = sample.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return {}
    rate_given_insult = 1 / (1 + (1 - base_rate) / (base_rate * _INSULT_ODDS))

    contexts_udf = make_text_udf(
        _extract_word_contexts, "uses array<struct<word:string,context:int,among:int>>"
    )
    is_toxic = F.col("toxic")
    toxic_log_ratio = math.log(rate_given_insult / base_rate)
    attribution = F.when(
        is_toxic, F.least(_ATTRIBUTION_WORDS / F.col("among"), F.lit(1.0))
    ).otherwise(0.0)
    non_toxic_evidence = F.count_if(~is_toxic) * math.log(
        (1 - rate_given_insult) / (1 - base_rate)
    )
    word_evidence = materialize(
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("toxic", F.inline(contexts_udf("text")["uses"]))
        .groupBy("toxic", "word", "context")
        .agg(F.min("among").alias("among"))
        .groupBy("word")
        .agg(
            (F.count_if(is_toxic) * toxic_log_ratio + non_toxic_evidence).alias(
                "evidence"
            ),
            (
                _deterministic_sum(attribution) * toxic_log_ratio + non_toxic_evidence
            ).alias("for_stem"),
        )
    )
    is_listed = F.col("word").isin(CUE_WORDS[Cue.INSULT])
    insult_weights = _compute_insult_weights(word_evidence, is_listed).filter(
        is_listed | (F.col("weight") >= _MIN_WEIGHT)
    )
    return dict(sorted(insult_weights.collect()))


def score_toxicity(
    docs: DataFrame, insults: Mapping[str, float] | None = None
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and the weighted ``toxic_clauses`` of each full text.

    ``insults`` extends the built-in insult lexicon or overrides its weights. The score is
    ``1 - exp(-evidence)``, where the evidence is the larger of two values: the highest total weight
    of clauses starting in any 500-token window, which surrounding clean text cannot lower, and the
    total weight of all clauses, normalised for long texts by the square root of their length.

    Only ``text`` is read; null or empty texts score 0. All rows, including duplicates, and input
    columns are preserved, but existing output columns are overwritten. Empty input returns no rows.
    """
    lexicon = {word: (Cue.INSULT, weight) for word, weight in (insults or {}).items()}
    for cue, cue_words in CUE_WORDS.items():
        builtin_entries = {
            word: (cue, float(cue in (Cue.INSULT, Cue.THREAT))) for word in cue_words
        }
        lexicon = (
            builtin_entries | lexicon
            if cue == Cue.INSULT
            else lexicon | builtin_entries
        )
    vocab = Texts.of(pa.array(list(lexicon)))
    vocab_hashes = vocab.hashes(vocab.offsets[:-1], vocab.offsets[1:])
    cue_lookup, weight_lookup = map(np.array, zip(*lexicon.values(), (Cue.OTHER, 0.0)))
    grammar = compile_grammar()

    def score_batch(column: pa.Array) -> dict:
        texts, words = _tokenize(column)
        vocab_indices = pc.index_in(
            texts.hashes(words.starts, words.ends), pa.array(vocab_hashes)
        )
        vocab_indices = vocab_indices.fill_null(-1).to_numpy()
        cues = cue_lookup[vocab_indices]
        weights = weight_lookup[vocab_indices]
        clauses = [[] for _ in range(len(texts))]
        clause_starts = [[] for _ in range(len(texts))]
        for row, sentence in _find_abusive_sentences(weights > 0, cues, words.offsets):
            matches = find_abusive_clauses(
                grammar, cues[sentence].tolist(), weights[sentence].tolist()
            )
            for start, end, weight in matches:
                span = slice(
                    words.starts[sentence][start], words.ends[sentence][end - 1]
                )
                clauses[row].append((texts.data[span].decode(), weight))
                clause_starts[row].append(sentence.start + start)
        scores = list(
            map(_score_text, clauses, clause_starts, np.diff(words.offsets).tolist())
        )
        return {"toxicity": scores, "toxic_clauses": clauses}

    schema = "toxicity double, toxic_clauses array<struct<clause:string,weight:double>>"
    return with_struct_fields(docs, make_text_udf(score_batch, schema)("text"))


def _compute_insult_weights(words: DataFrame, is_listed: Column) -> DataFrame:
    """Compute each ``word``'s posterior ``weight``, assuming insults cluster in insulting stems.

    ``evidence`` and ``for_stem`` are log-likelihood ratios of the word being an insult.
    """

    def log_likelihood(prior: float) -> Column:
        return _softplus(F.col("for_stem") + prior) - _softplus(F.lit(prior))

    def posterior(prior: float, evidence_column: str = "evidence") -> Column:
        return 1 / (1 + F.exp(-prior - F.col(evidence_column)))

    words = words.withColumn("stem", F.substring("word", 1, _STEM_CHARS))
    pooled_evidence = _deterministic_sum(
        log_likelihood(_FORM_PRIOR) - log_likelihood(_UNLISTED_PRIOR)
    )
    stems = words.groupBy("stem").agg(pooled_evidence.alias("pooled"))
    stem_posterior = posterior(_STEM_PRIOR, "pooled")
    unlisted_weight = stem_posterior * posterior(_FORM_PRIOR) + (
        1 - stem_posterior
    ) * posterior(_UNLISTED_PRIOR)
    weight = F.when(is_listed, posterior(_LISTED_PRIOR)).otherwise(unlisted_weight)
    return join_lookup(words, stems, ["stem"]).select("word", weight.alias("weight"))


def _softplus(value: Column) -> Column:
    """Compute ``log(1 + exp(value))`` without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))


def _deterministic_sum(value: Column) -> Column:
    """Sum in fixed point with six decimals, so the result is independent of row order."""
    return F.sum((value * 1e6).cast("bigint")) / 1e6


def _tokenize(column: pa.Array) -> tuple[Texts, WordSpans]:
    """Split texts into lowercase words and clause punctuation, trimming outer apostrophes."""
    cleaned = pc.replace_substring_regex(
        pc.replace_substring(column, "’", "'"), _NON_WORD_PATTERN, " "
    )
    texts = Texts.of(pc.utf8_lower(cleaned))
    words = texts.words(_WORD_BYTES, _PUNCTUATION_BYTES)
    data = texts.as_bytes()
    starts = words.starts + (data[words.starts] == ord("'"))
    ends = np.maximum(words.ends - (data[words.ends - 1] == ord("'")), starts)
    return texts, WordSpans(starts, ends, words.offsets)


def _extract_word_contexts(column: pa.Array) -> dict:
    """Extract the distinct words of each text with their context.

    ``context`` hashes the two neighbours of a word's first occurrence, and ``among`` is the number
    of distinct words in the text.
    """
    texts, words = _tokenize(column)
    hashes = texts.hashes(words.starts, words.ends)
    text_ids = arrays.offsets_to_segment_ids(words.offsets)
    first_indices, group_ids = arrays.distinct(hashes + text_ids.astype(np.uint64))
    np.minimum.at(first_indices, group_ids, np.arange(len(group_ids)))
    first_indices.sort()
    padded = np.insert(hashes, words.offsets, 0)
    positions = first_indices + text_ids[first_indices] + 1
    contexts = (
        (padded[positions - 1] * arrays.GOLDEN_GAMMA + padded[positions + 1]) >> 40
    ).astype(np.int32)
    distinct_words = texts.spans(
        words.starts[first_indices], words.ends[first_indices]
    ).cast(pa.string())
    offsets = np.searchsorted(first_indices, words.offsets)
    distinct_counts = np.diff(offsets).astype(np.int32)[text_ids[first_indices]]
    occurrences = pa.StructArray.from_arrays(
        [distinct_words, contexts, distinct_counts], ["word", "context", "among"]
    )
    return {"uses": pa.ListArray.from_arrays(offsets, occurrences)}


def _find_abusive_sentences(
    is_abusive: np.ndarray, cues: np.ndarray, offsets: np.ndarray
) -> list[tuple[int, slice]]:
    """Return the row index and token slice of each sentence with abusive words; others score 0."""
    boundaries = np.sort(
        np.concatenate([offsets, np.flatnonzero(cues == Cue.STOP) + 1])
    )
    ends = np.unique(np.searchsorted(boundaries, np.flatnonzero(is_abusive), "right"))
    rows = np.searchsorted(offsets, boundaries[ends - 1], "right") - 1
    return list(zip(rows.tolist(), map(slice, boundaries[ends - 1], boundaries[ends])))


def _score_text(
    clauses: list[tuple[str, float]], places: list[int], n_words: int
) -> float:
    """Score one text. ``places`` holds each clause's start token index, in ascending order."""
    if not clauses:
        return 0.0
    prefix_sums = np.cumsum([0.0, *(weight for _, weight in clauses)])
    window_ends = np.searchsorted(places, np.add(places, _UNDILUTED_WORDS))
    max_window_weight = (prefix_sums[window_ends] - prefix_sums[:-1]).max()
    scaled_total = prefix_sums[-1] / math.sqrt(max(1, n_words / _UNDILUTED_WORDS))
    return 1 - math.exp(-max(scaled_total, max_window_weight))
