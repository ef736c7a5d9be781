"""Column expressions built only from Spark's built-in functions, so they stay inside
whole-stage code generation and never ship rows to Python."""

from kestrel.functions.numeric import (
    cents,
    fahrenheit_hundredths,
    round_half_up_hundredths,
    tenths_celsius_to_fahrenheit,
    valid_score,
)
from kestrel.functions.text import (
    field_split,
    line_tokens,
    nonempty_word_tokens,
    normalize_word,
    quoted_name,
    word_tokens,
)

__all__ = [
    "cents",
    "fahrenheit_hundredths",
    "field_split",
    "line_tokens",
    "nonempty_word_tokens",
    "normalize_word",
    "quoted_name",
    "round_half_up_hundredths",
    "tenths_celsius_to_fahrenheit",
    "valid_score",
    "word_tokens",
]
