"""Language identification with a byte-level convolutional network trained on labelled texts."""

import math
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrack.llm import arrays
from shelftrack.llm.byte_network import (
    BATCH_SIZE,
    WINDOW_BYTES,
    ByteNetwork,
    softmax,
    split_into_windows,
)
from shelftrack.llm.columns import (
    temp_column_name,
    materialize,
    make_text_udf,
    with_struct_fields,
)
from shelftrack.llm.texts import Texts

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_SAMPLING_RANGE = 2**40


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier and its labels. ``network`` is None if there was no training data."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None

    def predict(self, column: pa.Array) -> dict:
        """Predict each text's language and its probability from the mean logits of its windows."""
        labels = np.full(len(column), UNDETERMINED, object)
        scores = np.zeros(len(column))
        has_letter = pc.match_substring_regex(column, _LETTER).fill_null(False)
        valid_idx = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
        if self.network and len(valid_idx):
            windows, lengths, offsets = split_into_windows(
                Texts.of(column.take(valid_idx)).lower()
            )
            logit_sums = np.add.reduceat(
                self.network.logits(windows) * lengths[:, None], offsets[:-1]
            )
            probs = softmax(logit_sums / arrays.sum_segments(lengths, offsets)[:, None])
            labels[valid_idx] = np.array(self.languages, object)[probs.argmax(axis=1)]
            scores[valid_idx] = probs.max(axis=1)
        return {"lang_pred": labels, "lang_score": scores}


def train_language_model(
    docs: DataFrame, max_examples: int = 12_000, steps: int = 600, seed: int = 0
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from a deterministic sample of at most ``max_examples`` rows.

    Sampling is stratified so that every language gets about the same share. Each of the ``steps``
    uses one batch of windows. Windows are sampled on the executors, evenly across the sampled rows
    and at random offsets, so a very long text costs no more than any other.

    Duplicate rows count separately. Rows with a null ``lang`` or no letters are ignored; if no rows
    remain, an empty model is returned.
    """
    labelled_df = docs.select("doc_id", "text", "lang").filter(
        F.col("lang").isNotNull()
    )
    lang_counts_df = labelled_df.groupBy("lang").count()
    lang_counts_df = materialize(
        lang_counts_df.orderBy(F.desc("count"), "lang").limit(max_examples)
    )
    counts = lang_counts_df.toArrow()["count"].to_numpy()
    lang_quota = max_examples / max(1, len(counts))
    windows_per_text = math.ceil(
        steps * BATCH_SIZE / max(1, counts.clip(max=lang_quota).sum())
    )
    sample_hash = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", F.octet_length("text")),
        F.lit(_SAMPLING_RANGE),
    )
    sample_rank = (sample_hash / _SAMPLING_RANGE * F.col("count")).alias("turn")

    def sample_windows(column: pa.Array, row_seeds: pa.Array) -> dict:
        samples = []
        for text, row_seed in zip(
            column.cast(pa.large_binary()).to_pylist(), row_seeds.to_pylist()
        ):
            starts = Random(row_seed).choices(
                range(max(1, len(text) - WINDOW_BYTES + 1)), k=windows_per_text
            )
            samples.append([text[start : start + WINDOW_BYTES] for start in starts])
        return {"windows": samples}

    windows_col = make_text_udf(sample_windows, "windows array<binary>")(
        "text", sample_hash
    )["windows"]
    examples = (
        labelled_df.join(F.broadcast(lang_counts_df), "lang")
        .filter((sample_rank < lang_quota) & F.col("text").rlike(_LETTER))
        .select(sample_rank, "lang", windows_col.alias("windows"))
        .orderBy("turn", "lang", "windows")
        .limit(max_examples)
        .toArrow()
    )
    if not len(examples):
        return LanguageModel()
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    windows, *_ = split_into_windows(
        Texts.of(pc.list_flatten(examples["windows"])).lower()
    )
    network = ByteNetwork.trained(windows, labels.repeat(windows_per_text), steps, seed)
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each full text's predicted language (``lang_pred``) and its probability (``lang_score``).

    Only ``text`` is read. A text that is null or has no letters gets ``und`` with score 0, as does
    every text if the model is empty. Ties go to the first language in code point order. All rows,
    including duplicates, and all columns are preserved; existing output columns are overwritten.
    Empty input gives an empty result. A single task processes all windows of a very long text.
    """
    return with_struct_fields(docs, _predict_language(model))


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter to the rows whose language is identified with a score of at least ``min_score``.

    Texts that are null or have no letters are always dropped. An empty model has no basis for
    rejecting other texts, so an unlabelled corpus keeps all of them.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(_LETTER))
    prediction = F.col(temp_col := temp_column_name())
    is_identified = (prediction["lang_pred"] != UNDETERMINED) & (
        prediction["lang_score"] >= min_score
    )
    return (
        docs.withColumn(temp_col, _predict_language(model))
        .filter(is_identified)
        .drop(temp_col)
    )


def _predict_language(model: LanguageModel) -> Column:
    return make_text_udf(model.predict, "lang_pred string, lang_score double")("text")
