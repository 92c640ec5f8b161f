"""Text cleaning and word splitting as built-in column expressions.

The cleaning steps follow the collector's rules, in this order: drop emoji
in three Unicode blocks, blank out commas and line feeds, drop lower-case
``http`` links, drop ``@`` mentions, drop straight double quotes. Nothing
else changes: no trimming, case folding or space collapsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as the collector's regular expressions understood it (Unicode
# whitespace), spelled out so every regex dialect agrees: U+0009-000D,
# U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.
WHITESPACE_CLASS = (
    r"\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
# Emoji blocks the collector removes: regional indicators, symbols and
# pictographs plus emoticons, transport and map symbols.
EMOJI_PATTERN = r"[\x{1F1E0}-\x{1F1FF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}]"
URL_PATTERN = "http[^" + WHITESPACE_CLASS + "]+"
MENTION_PATTERN = "@[^" + WHITESPACE_CLASS + "]+"
# Word gaps: runs of space, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAP_PATTERN = r"[ \t\n\x0B\f\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_emoji(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), EMOJI_PATTERN, "")


def blank_delimiters(text: Column | str) -> Column:
    """Turn each comma and each line feed into one space."""
    return F.translate(_col(text), ",\n", "  ")


def strip_urls(text: Column | str) -> Column:
    """Delete lower-case ``http`` with the non-whitespace run after it, even inside a word."""
    return F.regexp_replace(_col(text), URL_PATTERN, "")


def strip_mentions(text: Column | str) -> Column:
    """Delete ``@`` with the non-whitespace run after it (also e-mail domains)."""
    return F.regexp_replace(_col(text), MENTION_PATTERN, "")


def strip_quotes(text: Column | str) -> Column:
    """Delete straight double quotes; curly quotes stay."""
    return F.translate(_col(text), '"', "")


def clean_text(text: Column | str) -> Column:
    """All cleaning steps in the collector's order. Not idempotent, so apply once."""
    return strip_quotes(strip_mentions(strip_urls(blank_delimiters(strip_emoji(text)))))


def best_text(full_text: Column | str, text: Column | str) -> Column:
    """The full text when it is non-null and non-empty, otherwise the short text."""
    return F.coalesce(F.nullif(_col(full_text), F.lit("")), _col(text))


def words(text: Column | str) -> Column:
    """Array of the non-empty pieces of ``text`` between word gaps; null text gives null."""
    return F.filter(F.split(_col(text), WORD_GAP_PATTERN), lambda w: w != "")


def legacy_word_lists(text: Column | str) -> Column:
    """The collector's original tokens: split at every single space, keeping
    empty pieces, then split each piece again at word gaps, keeping the empty
    strings a gap at either end produces. Returns an array of arrays."""
    return F.transform(F.split(_col(text), " "), lambda piece: F.split(piece, WORD_GAP_PATTERN))


def char_length(text: Column | str) -> Column:
    """Length in Unicode code points (a supplementary-plane emoji counts 1)."""
    return F.char_length(_col(text))
