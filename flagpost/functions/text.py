"""Text cleaning steps, the full cleaning pipeline, and tokenizers for comments.

Stored scores depend on the exact cleaned output, so these quirks are intentional: removing newlines joins adjacent
words, HTML tags are kept, ``www`` starts a URL even inside a word, and Chinese, Japanese and Korean text is removed
along with emoji. Cleaning is not idempotent.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Contractions and abbreviations, expanded on whole-word matches. The leading space in " is" is intentional.
CONTRACTIONS = {
    "'s": " is",
    "ain't": "are not",
    "aren't": "are not",
    "can't": "cannot",
    "didn't": "did not",
    "don't": "do not",
    "fr": "for real",
    "hv": "have",
    "i'm": "i am",
    "ik": "i know",
    "won't": "will not",
    "wouldn't": "would not",
}

# Java regex patterns used by the cleaning steps.
WHITESPACE = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
HTML_TAG = r"<[^>]++>"
MENTION_OR_LINK = r"(?:@|htt://|http://|https://|www)[^ ]+"
PUNCTUATION = r"[-+.^:,!]"
EMOJI = r"[\x{200D}\x{231A}\x{23CF}\x{23E9}\x{24C2}-\x{10FFFF}]"
DIGIT = (
    r"[\p{Nd}\x{B2}\x{B3}\x{B9}\x{1369}-\x{1371}\x{19DA}\x{2070}\x{2074}-\x{2079}\x{2080}-\x{2089}"
    r"\x{2460}-\x{2468}\x{2474}-\x{247C}\x{2488}-\x{2490}\x{24EA}\x{24F5}-\x{24FD}\x{24FF}\x{2776}-\x{277E}"
    r"\x{2780}-\x{2788}\x{278A}-\x{2792}\x{10A40}-\x{10A43}\x{10E60}-\x{10E68}\x{11052}-\x{1105A}"
    r"\x{11F50}-\x{11F59}\x{16AC0}-\x{16AC9}\x{1E4F0}-\x{1E4F9}\x{1F100}-\x{1F10A}]"
)

LETTER = r"\p{L}"
_NAME_CHARACTERS = r"\p{L}\p{Nd}_"

# Characters commonly substituted for letters: digits, symbols and full-width letters.
HOMOGLYPHS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "$": "s"} | {
    chr(ord(letter) + 0xFEE0): letter for letter in string.ascii_lowercase
}


def _exclude_range(excluded_range: str, character_class: str) -> str:
    """Return ``character_class`` with ``excluded_range`` removed.

    Java checks the ranges in a class sequentially, so excluding common characters first halves the scan time.
    """
    return f"[[^{excluded_range}]&&{character_class}]"


def _replace_literal(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _normalize_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, _exclude_range(" -~", WHITESPACE), " ")


# The next four helpers expect whitespace to be normalized to U+0020.


def _collapse_spaces(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, "  +", " "))


def _drop_links(text: Column) -> Column:
    return F.regexp_replace(text, f"(?=[@hw]){MENTION_OR_LINK}", "")


def _drop_numbers(text: Column) -> Column:
    return F.regexp_replace(
        F.concat(F.lit(" "), text), f" {_exclude_range('A-z', DIGIT)}++(?![^ ])", ""
    )


def _expand_contractions(text: Column) -> Column:
    mapping = F.str_to_map(
        F.lit(",".join(f"{short}:{full}" for short, full in CONTRACTIONS.items()))
    )
    expanded = F.transform(
        words(text),
        lambda word: F.when(word.isin(*CONTRACTIONS), mapping[word]).otherwise(word),
    )
    return F.array_join(expanded, " ")


def trim_text(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(
        text, rf"\A{WHITESPACE}+|(?<!{WHITESPACE}){WHITESPACE}++\z", ""
    )


def remove_newlines(text: Column) -> Column:
    """Remove line feeds without inserting a space between adjacent words."""
    return _replace_literal(text, "\n", "")


def remove_backslashes(text: Column) -> Column:
    """Remove backslashes."""
    return _replace_literal(text, "\\", "")


def remove_hash_marks(text: Column) -> Column:
    """Remove ``#`` characters, keeping the hashtag text."""
    return _replace_literal(text, "#", "")


def split_ampersands(text: Column) -> Column:
    """Replace ``&`` with a space. HTML entities are not decoded."""
    return _replace_literal(text, "&", " ")


def collapse_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace to a single space and trim."""
    return _collapse_spaces(_normalize_whitespace(text))


def strip_html(text: Column) -> Column:
    """Remove HTML tags. :func:`clean_text` applies this only when ``drop_html`` is true."""
    return F.regexp_replace(text, HTML_TAG, "")


def remove_mentions_urls(text: Column) -> Column:
    """Remove mentions and URLs up to the end of the word, then collapse whitespace."""
    return _collapse_spaces(_drop_links(_normalize_whitespace(text)))


def remove_punctuation(text: Column) -> Column:
    """Remove only the seven characters in ``PUNCTUATION``."""
    return F.regexp_replace(text, PUNCTUATION, "")


def remove_numbers(text: Column) -> Column:
    """Remove digit-only words in any script, then collapse whitespace."""
    return _collapse_spaces(_drop_numbers(_normalize_whitespace(text)))


def remove_emoji(text: Column) -> Column:
    """Remove emoji and all other characters from U+24C2 upward."""
    return F.regexp_replace(text, _exclude_range(" -~", EMOJI) + "+", "")


def lowercase_text(text: Column) -> Column:
    """Convert to lowercase and trim."""
    return trim_text(F.lower(text))


def expand_short_forms(text: Column) -> Column:
    """Expand whole words found in ``CONTRACTIONS`` and rejoin all words with single spaces."""
    return _expand_contractions(_normalize_whitespace(text))


CLEANING_STEPS: tuple[Callable[[Column], Column], ...] = (
    trim_text,
    remove_newlines,
    remove_backslashes,
    remove_hash_marks,
    split_ampersands,
    collapse_whitespace,
    remove_mentions_urls,
    remove_punctuation,
    remove_numbers,
    remove_emoji,
    lowercase_text,
    expand_short_forms,
)


def _to_single_line(text: Column) -> Column:
    return _normalize_whitespace(
        split_ampersands(remove_hash_marks(remove_backslashes(remove_newlines(text))))
    )


def clean_text(text: Column, drop_html: bool = False) -> Column:
    """Apply the equivalent of all ``CLEANING_STEPS``, skipping trims that the final split makes redundant."""
    line = strip_html(_to_single_line(text)) if drop_html else _to_single_line(text)
    return _expand_contractions(
        F.lower(remove_emoji(_drop_numbers(remove_punctuation(_drop_links(line)))))
    )


def count_html_tags(text: Column) -> Column:
    """Count the HTML tags that ``clean_text(text, drop_html=True)`` removes."""
    return F.regexp_count(_to_single_line(text), F.lit(HTML_TAG))


def count_characters(text: Column, character_class: str) -> Column:
    """Count the code points in ``text`` that match a Java regex character class."""
    return F.length(text) - F.length(F.regexp_replace(text, character_class + "+", ""))


def tokenize_text(text: Column) -> Column:
    """Split text on Unicode whitespace, dropping empty strings."""
    return words(_normalize_whitespace(text))


def words(cleaned: Column) -> Column:
    """Split cleaned text into non-empty words, keeping any remaining punctuation."""
    return F.array_remove(F.split(cleaned, " "), "")


def tokens(cleaned: Column) -> Column:
    """Extract sequences of letters and apostrophes from cleaned text. Scorers use these tokens as lookup keys."""
    return F.regexp_extract_all(cleaned, F.lit(f"[{LETTER}']+"), 0)


def bigrams(items: Column) -> Column:
    """Join each pair of adjacent strings in an array with a space."""
    next_items = F.slice(items, 2, F.array_size(items))
    return F.transform(
        next_items, lambda item, index: F.concat_ws(" ", F.get(items, index), item)
    )


def mentioned_handles(text: Column) -> Column:
    """Extract distinct lowercased ``@handles`` from raw text, ignoring email addresses."""
    pattern = f"(?:^|[^{_NAME_CHARACTERS}])@([{_NAME_CHARACTERS}]+)"
    return F.array_distinct(
        F.transform(F.regexp_extract_all(text, F.lit(pattern), 1), F.lower)
    )


def skeleton(word: Column) -> Column:
    """Canonicalize a lowercase word: replace homoglyphs, remove non-letters and collapse repeated letters."""
    normalized = F.translate(word, "".join(HOMOGLYPHS), "".join(HOMOGLYPHS.values()))
    return F.regexp_replace(
        F.regexp_replace(normalized, f"[^{LETTER}]+", ""), r"(.)\1++", "$1"
    )
