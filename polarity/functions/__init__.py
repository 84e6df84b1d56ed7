"""Column-level functions: text cleaning, tokenizing and label parsing."""

from polarity.functions.labels import label_value, parse_label_number, strip_white_space
from polarity.functions.text import (
    clean_text,
    remove_stop_words,
    squeeze_repeats,
    stop_words,
    strip_links,
    strip_markup,
    strip_mentions_hashtags,
    terms,
    tokenize,
)

__all__ = [
    "clean_text", "label_value", "parse_label_number",
    "stop_words",
    "strip_white_space", "terms",
]
