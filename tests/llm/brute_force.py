"""Brute-force reference implementations of the corpus operators, used for expected results."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
BENCHMARK_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
END_MARKER = None


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def get_ngrams(items, n: int) -> list[tuple]:
    return [tuple(items[i : i + n]) for i in range(len(items) - n + 1)]


def find_sensitive_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = [
        (kind, *m.span()) for kind, matches in matches_by_kind.items() for m in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def remove_duplicate_spans(docs: list[tuple], min_length: int) -> list[tuple]:
    """Remove byte spans that also occur in a document with a lower ID.

    Return each document's ID, original size, number of removed spans and remaining bytes.
    """
    docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_by_span = {}
    for doc_id, data in sorted(doc for doc in docs if doc[0] is not None):
        for i in range(len(data) - min_length + 1):
            first_doc_by_span.setdefault(data[i : i + min_length], doc_id)
    rows = []
    for doc_id, data in docs:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_by_span[data[i : i + min_length]] < doc_id
            ):
                duplicate_mask[i : i + min_length] = b"x" * min_length
        remaining = bytes(
            byte for byte, removed in zip(data, duplicate_mask) if not removed
        )
        rows.append(
            (doc_id, len(data), len(re.findall(b"x+", duplicate_mask)), remaining)
        )
    return rows


def compute_text_metrics(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = get_ngrams(words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


class NgramModel:
    """An interpolated n-gram language model, evaluated recursively without an automaton."""

    def __init__(self, texts: list[str | None], priors: tuple[float, ...]):
        self.priors = priors
        self.counts = Counter()
        self.histories = Counter()
        for text in texts:
            for history, token in self.events(text):
                for start in range(len(history) + 1):
                    self.counts[history[start:], token] += 1
                    self.histories[history[start:]] += 1
        self.vocabulary = {token for history, token in self.counts if not history}

    def events(self, text: str | None) -> list[tuple]:
        tokens = (END_MARKER, *WORD_PATTERN.findall(lower(text)), END_MARKER)
        context_size = len(self.priors)
        return [
            (tokens[max(0, i - context_size) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def chance(self, history: tuple, token: str | None) -> float:
        count = self.counts[history, token]
        total = self.histories[history]
        if not history:
            return (count + 0.5) / (total + 0.5 * (len(self.vocabulary) + 1))
        prior = self.priors[len(history) - 1]
        return (count + prior * self.chance(history[1:], token)) / (total + prior)

    def scores(self, text: str | None) -> tuple:
        """Score a text against the model.

        Return the total, in-vocabulary and training token counts, followed by the unigram and
        full-model log10 probabilities.
        """
        events = self.events(text)
        in_vocab_count = sum(token in self.vocabulary for _, token in events)
        unigram_log_prob = sum(
            math.log10(self.chance((), token)) for _, token in events
        )
        ngram_log_prob = sum(math.log10(self.chance(*event)) for event in events)
        return (
            len(events),
            in_vocab_count,
            self.histories[()],
            unigram_log_prob,
            ngram_log_prob,
        )


def find_benchmark_hits(
    docs: list[tuple], items: list[tuple], ngram_size: int
) -> list[tuple]:
    """Return each document's ID, word count, matched word positions and sorted matched item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := BENCHMARK_WORD_PATTERN.findall(lower(text)):
            for ngram in get_ngrams(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add("" if item_id is None else str(item_id))
    rows = []
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = BENCHMARK_WORD_PATTERN.findall(lower(text))
        hit_positions = set()
        matched_ids = set()
        for n in ngram_lengths:
            for i, ngram in enumerate(get_ngrams(words, n)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(i, i + n))
                    matched_ids |= item_ids_by_ngram[ngram]
        rows.append((doc_id, len(words), sorted(hit_positions), sorted(matched_ids)))
    return rows


def find_similarity_groups(
    docs: list[tuple], shingle_size: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    """Cluster documents by all-pairs Jaccard similarity of their shingle sets.

    Return each document's ID, shingle count, connected component ID and number of edges.
    """
    word_lists = [WORD_PATTERN.findall(lower(text)) for _, text in docs]
    shingle_sets = [
        set(get_ngrams(words, min(shingle_size, len(words)))) if words else set()
        for words in word_lists
    ]
    shingle_sets = [
        {" ".join(shingle) for shingle in shingles} for shingles in shingle_sets
    ]
    components = [{i} for i in range(len(docs))]
    degrees = Counter()
    candidates = [
        i
        for i, (doc_id, _) in enumerate(docs)
        if doc_id is not None and shingle_sets[i]
    ]
    candidates.sort(key=lambda i: len(shingle_sets[i]))
    for position, left in enumerate(candidates):
        for right in candidates[position + 1 :]:
            if 100 * len(shingle_sets[left]) < threshold_pct * len(shingle_sets[right]):
                break
            overlap = len(shingle_sets[left] & shingle_sets[right])
            if 100 * overlap >= threshold_pct * (
                len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
            ):
                degrees.update([left, right])
                if components[left] is not components[right]:
                    merged = components[left] | components[right]
                    for member in merged:
                        components[member] = merged
    return [
        (
            doc_id,
            len(shingle_sets[i]),
            min(docs[member][0] for member in components[i]),
            degrees[i],
        )
        for i, (doc_id, _) in enumerate(docs)
    ]


def compute_capped_targets(sizes: dict, weights: dict, max_epochs: int = 3) -> dict:
    """Allocate the total word count by weight, redistributing any excess over a source's cap."""
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weight / (sum(uncapped.values()) or 1)
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def allocate_sainte_lague(votes: list[float], seats: int) -> list[int]:
    """Return each seat's winner by highest Sainte-Lague quotient, breaking ties by lowest index."""
    seat_counts, winners = [0] * len(votes), []
    for _ in range(seats):
        winners.append(
            max(
                range(len(votes)),
                key=lambda i: Fraction(votes[i]) / (2 * seat_counts[i] + 1),
            )
        )
        seat_counts[winners[-1]] += 1
    return winners
