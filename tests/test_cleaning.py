"""Test cleaning and tagging on synthetic storefront text."""

import re
import unicodedata

from pyspark.sql import functions as F

from shelftrack.functions.text import tokenize_title, word_bigrams
from shelftrack.sources.tables import read_table
from tests.support import table, collect_sorted_tuples


def clean_field_values(spark, clean_fn, raw_field, texts, output_field):
    cleaned_df = clean_fn(
        table(spark, "raw_records", [{raw_field: text} for text in texts])
    )
    return [
        value
        for _, value in collect_sorted_tuples(cleaned_df, "record_id", output_field)
    ]


def test_tokenization_ignores_case_accents_and_unicode_form(spark):
    titles = [
        unicodedata.normalize(form, "🔥ĐIỆN thoại-Ốp  5G") for form in ("NFC", "NFD")
    ]
    tokens = tokenize_title(F.col("name"))
    listings_df = table(
        spark, "listings", [{"name": title} for title in [*titles, "…"]]
    )
    expected = (["dien", "thoai", "op", "5g"], ["dien thoai", "thoai op", "op 5g"])
    assert collect_sorted_tuples(listings_df.select(tokens, word_bigrams(tokens))) == [
        ([], []),
        expected,
        expected,
    ]


def test_tokenization_matches_full_unicode_decomposition_for_every_letter(spark):
    def compute_reference_tokens(title):
        decomposed = unicodedata.normalize("NFD", title.lower())
        unaccented = "".join(
            character
            for character in decomposed
            if not unicodedata.category(character).startswith("M")
        )
        return re.findall("[a-z0-9]+", unaccented.replace("đ", "d"))

    characters = [
        *filter(str.isalpha, map(chr, range(0x10000))),
        *map(chr, range(0x370)),
    ]
    title = " ".join(f"x{character}y" for character in characters)
    tokens_df = table(spark, "listings", [{"name": title}]).select(
        tokenize_title("name")
    )
    assert tokens_df.first()[0] == compute_reference_tokens(title)
