"""Column functions: native Spark expressions, no UDFs."""
from gleaner.functions.pages import is_not_found, is_usable_html
from gleaner.functions.surveys import payment_number, relative_year, response_id, survey_key, survey_name
from gleaner.functions.text import (
    cloud_tokens,
    remove_stopwords,
    whitespace_tokens,
    word_class,
    word_tokens,
)

__all__ = [
     "is_not_found", "is_usable_html", "payment_number", "relative_year",
    "response_id", "survey_key", "survey_name", "cloud_tokens", "remove_stopwords", "whitespace_tokens",
    "word_class", "word_tokens",
]
