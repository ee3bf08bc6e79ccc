"""Column-level building blocks. All but ``terms`` are built-in Spark SQL expressions."""

from reviewscope.functions.parsing import is_plain_integer, lenient_int, trim_blanks, utc_date, written_seconds
from reviewscope.functions.text import (
    clean_text,
    collapse_whitespace,
    length_bucket,
    lowercase,
    rating_label,
    sentiment_text,
    strip_html_tags,
    strip_symbols,
    text_length,
    trim_text,
)
from reviewscope.functions.metrics import (
    accuracy,
    f1_score,
    precision,
    recall,
)
from reviewscope.functions.split import split_of
from reviewscope.functions.vectors import (
    positive_probability,
    vector_indices,
    vector_values,
)

__all__ = [
    "is_plain_integer",
    "lenient_int",
    "trim_blanks",
    "utc_date",
    "written_seconds",
    "clean_text",
    "collapse_whitespace",
    "length_bucket",
    "lowercase",
    "rating_label",
    "sentiment_text",
    "strip_html_tags",
    "strip_symbols",
    "text_length",
    "trim_text",
    "accuracy",
    "f1_score",
    "precision",
    "recall",
    "split_of",
    "positive_probability",
    "vector_indices",
    "vector_values",
]
