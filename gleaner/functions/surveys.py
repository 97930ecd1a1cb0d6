"""Survey identity, payment number, relative year and response id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def payment_number(survey: Column | str, compat: bool = False) -> Column:
    """0 for 'enrollment', N for 'payment_N', NULL for other names.

    ``compat=True`` reads the first run of the digits 1-9, so 'payment_10' is 1.
    """
    survey = _c(survey)
    if compat:
        number = (F.regexp_extract(survey, r"([1-9]+)", 1)).try_cast("bigint")
    else:
        number = (F.regexp_extract(survey, r"^payment_([0-9]+)$", 1)).try_cast("bigint")
    return F.when(survey == F.lit("enrollment"), F.lit(0).cast("bigint")).otherwise(number)


def survey_name(payment: Column | str) -> Column:
    """Inverse of :func:`payment_number`: 'enrollment' for 0, else 'payment_N'."""
    payment = _c(payment)
    return F.when(payment == 0, F.lit("enrollment")).otherwise(F.concat(F.lit("payment_"), payment.cast("string")))


def survey_key(recipient_id: Column | str, payment: Column | str) -> Column:
    """'<recipient_id>_<payment>'; NULL when either part is NULL."""
    return F.concat(_c(recipient_id).cast("string"), F.lit("_"), _c(payment).cast("string"))


# Larger ages leave the calendar: 99,999 years in each unit.
LARGEST_AGE = {"year": 99_999, "month": 1_199_988, "day": 36_524_634, "hour": 876_591_216}


def relative_year(time_text: Column | str, as_of: Column | str, compat: bool = False) -> Column:
    """Calendar year of ``as_of`` minus 'N units ago'.

    Units are tested by substring in the order year, month, day, hour; N is
    the first run of digits (with ``compat=True`` the first run of 1-9, so
    '10 months' counts as 1 month).  Months and years clamp to month end.
    NULL for missing text, no digit, an age over LARGEST_AGE, or another unit ('2 weeks ago').  The
    session time zone must be UTC for the year to be the UTC year.
    """
    text = _c(time_text)
    as_of = _c(as_of)
    digits = r"([1-9]+)" if compat else r"([0-9]+)"
    n = (F.regexp_extract(text, digits, 1)).try_cast("int")
    shifted = None
    for place, (unit, most) in zip((0, 1, 3, 4), LARGEST_AGE.items(), strict=True):
        parts = [F.lit(0)] * 7
        parts[place] = F.when(n <= most, n)
        earlier = as_of - F.make_interval(*parts)
        shifted = F.when(text.contains(unit), earlier) if shifted is None else shifted.when(text.contains(unit), earlier)
    return F.year(shifted).cast("bigint")


def response_id(recipient_id: Column | str, survey: Column | str, response: Column | str) -> Column:
    """Lower-case MD5 hex of recipient id, survey name and answer, concatenated.

    The question is not part of it, so equal answers in one survey share an id.
    """
    return F.md5(F.concat(_c(recipient_id).cast("string"), _c(survey), _c(response)))
