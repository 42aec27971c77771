"""Encode texts as token ids using a given byte-level BPE vocabulary."""

import base64
import heapq
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from shelftrack.llm import arrays
from shelftrack.llm.texts import Texts, byte_class

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that corresponds to the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WHITESPACE_BYTES = byte_class(r"[\x20\x09-\x0D]")
_MAX_CHUNK_BYTES = 2**14
# This string cannot occur inside a chunk because its space would start a new one.
_CHUNK_SEPARATOR = "| |"


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer with token bytes indexed by id. The next free id marks end of document."""

    tokens: tuple[bytes, ...]

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a rank file, defaulting to ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``."""
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Set TOKENIZER_DIR to the folder that holds {DEFAULT_VOCABULARY}"
            )
        rank_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        entries = (
            line.rpartition(b" ")
            for line in rank_file.read_bytes().splitlines()
            if line
        )
        tokens_by_rank = {
            int(rank): base64.b64decode(token) for token, _, rank in entries
        }
        return cls(tuple(tokens_by_rank[rank] for rank in range(len(tokens_by_rank))))

    @property
    def end_id(self) -> int:
        """The end-of-document token id, also used for padding."""
        return len(self.tokens)

    @property
    def id_type(self) -> str:
        """The narrowest little-endian NumPy dtype that fits every token id."""
        return "<u2" if self.end_id < 2**16 else "<u4"

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets.

        Each distinct chunk is encoded once, giving the same ids as encoding the full text. Words
        over 16 KB fall back to pure-Python BPE, which takes a few seconds per megabyte.
        """
        boundaries = _find_chunk_boundaries(texts)
        chunks = pc.dictionary_encode(texts.cut(boundaries))
        is_long = pc.greater(pc.binary_length(chunks.dictionary), _MAX_CHUNK_BYTES)
        short_chunks = pc.if_else(is_long, b"", chunks.dictionary)
        distinct_chunks = pa.LargeListArray.from_arrays(
            [0, len(short_chunks)], short_chunks
        )
        joined = pc.binary_join(
            distinct_chunks, pa.scalar(_CHUNK_SEPARATOR, pa.large_binary())
        )
        chunk_tokens = self._encoding.encode_to_numpy(
            joined[0].as_py().decode() + _CHUNK_SEPARATOR, allowed_special="all"
        ).astype(self.id_type)
        if long_chunk_tokens := [
            self._long_piece(chunk)
            for chunk in chunks.dictionary.filter(is_long).to_pylist()
        ]:
            positions = np.flatnonzero(chunk_tokens == self.end_id)[
                is_long.to_numpy(zero_copy_only=False)
            ]
            chunk_tokens = np.insert(
                chunk_tokens,
                np.repeat(positions, list(map(len, long_chunk_tokens))),
                np.concatenate(long_chunk_tokens),
            )
        ends = np.flatnonzero(chunk_tokens == self.end_id).astype(np.int32)
        codes = chunks.indices.to_numpy()
        sizes = (np.diff(ends, prepend=np.int32(-1)) - 1)[codes]
        offsets = arrays.sizes_to_offsets(sizes)
        token_ids = np.empty(offsets[-1], self.id_type)
        for batch in arrays.slice_by_budget(sizes, 2**16):
            gather_indices = arrays.concat_ranges(
                ends[codes[batch]] - sizes[batch], sizes[batch]
            )
            token_ids[offsets[batch.start] : offsets[batch.stop]] = chunk_tokens[
                gather_indices
            ]
        offsets = offsets[np.searchsorted(boundaries, texts.offsets)]
        return np.insert(token_ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def decode(self, token_ids: np.ndarray) -> str:
        """Decode the token ids of one complete document."""
        return b"".join(
            self.tokens[i] for i in token_ids.tolist() if i != self.end_id
        ).decode()

    def _long_piece(self, chunk: bytes) -> list[int]:
        """Encode a chunk whose words may be too long for tiktoken to split and merge."""
        token_ids = []
        for word in regex.findall(SPLIT_PATTERN, chunk.decode()):
            is_long = len(word.encode()) > _MAX_CHUNK_BYTES
            token_ids += (
                self._merged(word.encode())
                if is_long
                else self._encoding.encode_ordinary(word)
            )
        return token_ids

    def _merged(self, word: bytes) -> list[int]:
        """Encode a word with heap-based BPE, merging the leftmost lowest-ranked pair first."""
        size = len(word)
        ranks = self._ranks
        merge_heap = []
        # Doubly linked list indexed by token start: the token's end and the previous token's start.
        ends = [*range(1, size + 1), None]
        prev_starts = list(range(-1, size))

        def push_merge_candidate(start: int) -> None:
            end = start >= 0 and ends[ends[start]]
            if end and word[start:end] in ranks:
                heapq.heappush(merge_heap, (ranks[word[start:end]], start, end))

        for start in range(size):
            push_merge_candidate(start)
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            if (middle := ends[start]) and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, None, start
                push_merge_candidate(prev_starts[start])
                push_merge_candidate(start)
        return [ranks[word[start:end]] for start, end in enumerate(ends) if end]

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {token: rank for rank, token in enumerate(self.tokens)}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={_CHUNK_SEPARATOR: self.end_id},
        )


def _find_chunk_boundaries(texts: Texts) -> np.ndarray:
    """Find offsets at which texts can be split into chunks without changing their tokenization.

    The split pattern always starts a new match at whitespace that follows non-whitespace. Only
    visible ASCII, two-byte characters from U+00C0 and three-byte characters from U+3040 are
    checked, as these are guaranteed not to be whitespace.
    """
    data = texts.as_bytes()
    is_boundary = np.frombuffer(
        texts.data.translate(_WHITESPACE_BYTES), bool, len(data) + 1
    ).copy()
    after_visible = (data > 0x20) & (data < 0x7F)
    after_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    leading_bytes = data[:-2].astype(np.uint16) << 8 | data[1:-1]
    after_visible[2:] |= (leading_bytes >= 0xE381) & (leading_bytes < 0xF000)
    is_boundary[1:] &= after_visible
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
