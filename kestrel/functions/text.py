"""Text expressions: line tokenising, word normalising and quoted-name extraction.

Tokenising follows the classic Java ``String.split`` contract that the word reports are
defined by: trailing empty tokens are dropped, a leading separator yields an empty first
token, an empty line is one empty token and a line made only of white space has none.
Spark's ``split`` keeps trailing empties, so the trailing white space is removed first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the word reports define it: space, tab, LF, VT, FF, CR.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"
_TRAILING_WS = WHITESPACE_CLASS + r"+\z"
_WS_RUN = WHITESPACE_CLASS + "+"

# Everything except ASCII letters, ASCII digits, '_' and white space is deleted from words.
_NOT_WORD_CHAR = r"[^a-zA-Z0-9_ \t\n\x0B\f\r]"

# The leftmost, then shortest, double-quoted span with at least one character inside.
_QUOTED_SPAN = r'(?s)".+?"'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field_split(line: Column | str, separator_regex: str) -> Column:
    """Split ``line`` at every match of ``separator_regex``, dropping trailing empty fields.

    A null line gives null; a line that is nothing but separators gives an empty array.
    """
    line = _col(line)
    trailing = f"(?:{separator_regex})+\\z"
    stripped = F.regexp_replace(line, trailing, "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, separator_regex, -1))
    )


def line_tokens(line: Column | str) -> Column:
    """Tokens of a prose line split at runs of white space (see module notes)."""
    return field_split(line, _WS_RUN)


def normalize_word(token: Column | str) -> Column:
    """Lower-case, then delete every character other than ASCII letters, digits, '_' and white space."""
    return F.regexp_replace(F.lower(_col(token)), _NOT_WORD_CHAR, "")


def word_tokens(line: Column | str) -> Column:
    """Normalised words of a line, empty words included, in line order.

    Tokens never contain white space and normalising never deletes it, so the tokens are
    joined by single spaces, normalised in one pass and split at single spaces again: one
    piece per token, empty ones included, with no per-element lambda."""
    tokens = line_tokens(line)
    rejoined = F.split(normalize_word(F.array_join(tokens, " ")), " ", -1)
    return F.when(F.size(tokens) == 0, tokens).otherwise(rejoined)


def nonempty_word_tokens(line: Column | str) -> Column:
    """Non-empty normalised words of a line, in line order.

    Normalising deletes characters but never white space, so normalising the whole line
    and then splitting it at white-space runs yields the same non-empty words as splitting
    first and normalising each token; only tokens that become empty can merge, and those
    are removed. This order keeps the work in generated code, with no per-element lambda."""
    return F.array_remove(F.split(normalize_word(line), _WS_RUN, -1), "")


def quoted_name(label: Column | str) -> Column:
    """The name inside a raw label: the leftmost, then shortest, double-quoted span with at
    least one character inside, quotes included; '' when there is none; null for null."""
    return F.regexp_extract(_col(label), _QUOTED_SPAN, 0)
