"""Text expressions for Vietnamese product titles."""

import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelftrack.rules import KeywordRules

# Unicode whitespace: six control characters plus the separators, which are all below U+3001.
_WHITESPACE = "\t\n\v\f\r\x85" + "".join(
    char
    for char in map(chr, range(0x3001))
    if unicodedata.category(char).startswith("Z")
)


def _build_ascii_folding_map() -> dict[str, str]:
    """Map each uppercase or accented Latin letter to its lowercase ASCII base letter."""
    letters = filter(str.isalpha, map(chr, range(0x2200)))
    bases = {
        char: unicodedata.normalize("NFD", char.lower())[0].replace("đ", "d")
        for char in letters
    }
    return {
        letter: base
        for letter, base in bases.items()
        if base.isascii() and base != letter
    }


_ASCII_FOLDING_MAP = _build_ascii_folding_map()


def has_text(col_name: str) -> Column:
    """Check that a column is neither null nor empty. The result is never null."""
    return F.col(col_name).isNotNull() & (F.col(col_name) != "")


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.btrim(text, F.lit(_WHITESPACE))


def tokenize_title(title: Column | str) -> Column:
    """Fold case and accents in any Unicode form, then extract ``[a-z0-9]+`` tokens in order."""
    folded = F.translate(
        title, "".join(_ASCII_FOLDING_MAP), "".join(_ASCII_FOLDING_MAP.values())
    )
    return F.regexp_extract_all(
        F.regexp_replace(folded, r"\p{M}+", ""), F.lit("[a-z0-9]+"), 0
    )


def word_bigrams(words: Column) -> Column:
    """Return space-joined word bigrams; most Vietnamese nouns are two-word compounds."""
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(
        next_words, lambda word, index: F.concat_ws(" ", words[index], word)
    )


def tag_by_keyword(title_lower: Column, rules: KeywordRules, fallback: str) -> Column:
    """Return the first tag with a keyword anywhere in the lowercased title, or ``fallback``."""
    matches = [
        F.when(
            F.exists(
                F.lit(list(keywords)), lambda keyword: title_lower.contains(keyword)
            ),
            tag,
        )
        for tag, keywords in rules.items()
        if keywords
    ]
    return F.coalesce(*matches, F.lit(fallback))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
