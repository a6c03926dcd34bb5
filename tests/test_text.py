"""Tests for text cleaning and its individual steps. All inputs are synthetic, and many are deliberately malformed."""

import itertools
import sys
from functools import reduce

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flagpost.functions import text
from tests.awkward import SEPARATORS, TEXT_FRAGMENTS

TEXT_CLEANING_CASES = {
    "  Hello   WORLD  ": "hello world",
    "one\ntwo": "onetwo",
    "one\r\ntwo": "one two",
    "a\\b #tag": "ab tag",
    "Q&A &amp; more": "q a amp; more",
    "<b>Bold</b> move": "<b>bold</b> move",
    "@sam see https://example.com/a?b=1 now": "see now",
    "https://example.com/?a=1&b=2": "b=2",
    "mail sam@example.com @ noon": "mail sam @ noon",
    "awww awwww awww!": "awww a a",
    "HTTP://EXAMPLE.COM htt://x": "http//examplecom",
    "@sam\nthanks all": "all",
    "ww#w.example.com end": "end",
    "WWW.x": "wwwx",
    "well-known, right?! (yes); a+b^c: ok.": "wellknown right? (yes); abc ok",
    "3.14 1,000 -5 10:30 2nd 50% $9": "2nd 50% $9",
    "² ٣ ½": "½",
    "100😀 100 😀": "100",
    "good😀bad": "goodbad",
    "good 😀 bad": "good bad",
    "1\N{VARIATION SELECTOR-16}\N{COMBINING ENCLOSING KEYCAP}": "1\N{COMBINING ENCLOSING KEYCAP}",
    "你好 안녕 CAFÉ ДА": "café да",
    "I'm sure, IK fr! Don't": "i am sure i know for real do not",
    "ain't aren't didn't won't can't wouldn't hv": "are not are not did not will not cannot would not have",
    "it's isn't don’t fr?": "it's isn't don’t fr?",
    "it 's ok": "it  is ok",
    "'s": " is",
    "a\N{NO-BREAK SPACE}b\N{IDEOGRAPHIC SPACE}c\x1cd": "a b c d",
    "!!! 42": "",
    "": "",
    "İ ΟΔΟΣ": "i\N{COMBINING DOT ABOVE} οδος",
    None: None,
}

ALL_UNICODE_CHARS = [
    chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
]
TEXTS_STRATEGY = st.lists(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS + SEPARATORS) | st.text(max_size=3), max_size=12
    ).map("".join),
    min_size=60,
    max_size=60,
)


def apply_to_texts(spark, transform, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return df.select(transform(F.col("text"))).toArrow().column(0).to_pylist()


def step_by_step(column):
    return reduce(lambda acc, step: step(acc), text.CLEANING_STEPS, column)


@pytest.mark.parametrize("cleaner", [text.clean_text, step_by_step])
def test_cleaning_preserves_edge_case_behavior(spark, cleaner):
    assert (
        dict(
            zip(
                TEXT_CLEANING_CASES,
                apply_to_texts(spark, cleaner, list(TEXT_CLEANING_CASES)),
            )
        )
        == TEXT_CLEANING_CASES
    )


@settings(max_examples=10, deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_clean_text_matches_sequential_steps(spark, texts):
    assert apply_to_texts(spark, text.clean_text, texts) == apply_to_texts(
        spark, step_by_step, texts
    )


def test_whitespace_matches_python_isspace(spark):
    whitespace_mask = apply_to_texts(
        spark,
        lambda column: F.array_size(text.tokenize_text(column)) == 0,
        ALL_UNICODE_CHARS,
    )
    assert list(itertools.compress(ALL_UNICODE_CHARS, whitespace_mask)) == list(
        filter(str.isspace, ALL_UNICODE_CHARS)
    )


def test_digits_match_python_isdigit(spark):
    non_whitespace = [
        character for character in ALL_UNICODE_CHARS if not character.isspace()
    ]
    digit_mask = apply_to_texts(
        spark, lambda column: text.remove_numbers(column) == "", non_whitespace
    )
    assert list(itertools.compress(non_whitespace, digit_mask)) == list(
        filter(str.isdigit, non_whitespace)
    )


def test_lowercase_matches_python_lower(spark):
    letters = [
        character for character in ALL_UNICODE_CHARS[:0x24C2] if character.isalpha()
    ]
    texts = [
        template.format(letter)
        for letter in letters
        for template in ("{}", "{}Σ", "ΑΣ{}")
    ]
    assert apply_to_texts(spark, text.lowercase_text, texts) == [
        value.lower() for value in texts
    ]


def test_emoji_removal_strips_all_code_points_from_u24c2(spark):
    remaining_chars = "".join(
        apply_to_texts(spark, text.remove_emoji, ALL_UNICODE_CHARS)
    )
    assert list(map(ord, remaining_chars)) == [
        code for code in range(0x24C2) if code not in (0x200D, 0x231A, 0x23CF, 0x23E9)
    ]


def test_html_removal(spark):
    texts = [
        "a<br>b",
        "<> a < b",
        "<a href='http://x y'>link</a>",
        "<<b>>",
        "<\n>",
        "< >x",
        "ww<i>w.x",
    ]
    cleaned = apply_to_texts(
        spark, lambda column: text.clean_text(column, drop_html=True), texts
    )
    assert cleaned == ["ab", "<> a < b", "link", ">", "<>", "x", ""]
    assert apply_to_texts(spark, text.count_html_tags, texts) == [1, 0, 2, 1, 0, 1, 1]


def test_long_texts_are_cleaned_without_truncation(spark):
    assert apply_to_texts(
        spark, step_by_step, ["A" + " " * 200_000 + "1 " * 50_000 + "END "]
    ) == ["a end"]
    assert apply_to_texts(spark, text.clean_text, ["fr " * 100_000 + "END"]) == [
        "for real " * 100_000 + "end"
    ]


def test_tokens_are_runs_of_letters_and_apostrophes(spark):
    assert apply_to_texts(spark, text.tokens, ["ma'am? cl0wn (да)", "", None]) == [
        ["ma'am", "cl", "wn", "да"],
        [],
        None,
    ]


def test_bigrams_overlap(spark):
    bigrams = apply_to_texts(
        spark,
        lambda column: text.bigrams(text.words(column)),
        ["a a  a b", "a", "", None],
    )
    assert bigrams == [["a a", "a a", "a b"], [], [], None]


def test_extracts_mentioned_handles(spark):
    texts = [
        "@Sam,@sam @kit_2!",
        "me@example.com",
        "@a@b",
        "@@x @ y",
        "𝒜@no 😀@yes",
        "@ΟΔΟΣ",
    ]
    assert apply_to_texts(spark, text.mentioned_handles, texts) == [
        ["sam", "kit_2"],
        [],
        ["a"],
        ["x"],
        ["yes"],
        ["οδος"],
    ]
