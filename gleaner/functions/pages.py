"""Predicates over raw profile pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sentence a profile page shows for an id that does not exist.  Each
# apostrophe may be written literally, as a numeric or named entity, or as a
# right single quotation mark.
NOT_FOUND_SENTENCE = "Sorry, the recipient you're looking for can't be found"
APOSTROPHE_FORMS = ["'", "&#39;", "&#039;", "&#x27;", "&apos;", "&rsquo;", "&#8217;", "’"]


def not_found_pattern(sentence: str = NOT_FOUND_SENTENCE) -> str:
    """A Java regular expression matching ``sentence`` with any apostrophe form."""
    apostrophe = "(?:" + "|".join(_quote(a) for a in APOSTROPHE_FORMS) + ")"
    return apostrophe.join(_quote(part) for part in sentence.split("'"))


def _quote(text: str) -> str:
    return "\\Q" + text + "\\E" if text else ""


def is_not_found(html: Column | str, sentence: str = NOT_FOUND_SENTENCE) -> Column:
    """True when the page contains the not-found sentence; NULL for NULL html."""
    html = F.col(html) if isinstance(html, str) else html
    prefix = sentence.split("'")[0]
    # The cheap substring test guards the regular expression.
    return html.contains(prefix) & html.rlike(not_found_pattern(sentence))


def is_usable_html(html: Column | str, sentence: str = NOT_FOUND_SENTENCE) -> Column:
    """Non-empty html that is not a not-found page."""
    html = F.col(html) if isinstance(html, str) else html
    return html.isNotNull() & (F.length(html) > 0) & ~F.coalesce(is_not_found(html, sentence), F.lit(False))


def is_fetched(http_status: Column | str = "http_status", fetch_error: Column | str = "fetch_error") -> Column:
    """True unless the fetch failed or was answered with an error status; pages from files have no status."""
    status, error = (F.col(c) if isinstance(c, str) else c for c in (http_status, fetch_error))
    return error.isNull() & (status.isNull() | (status < 400))
