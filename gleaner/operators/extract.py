"""Profile-page extraction: recipient details, surveys and response rows.

The page is parsed once (:func:`parse_profiles`); recipient fields and
survey containers are then read from the parsed records with native
higher-order functions.  Survey discovery (``payment_N`` strings) runs on the
raw html in the JVM before the Python stage, so it costs no extra pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.functions import amounts, pages, surveys
from gleaner.operators.html import Scope, parse_pages

NAME_CLASS = "card-name card-name-profile"
COMPLETED_CLASS = "no-updates-message"
FACT_CONTENT = "fact-content"
FACT_SCOPES = {
    "age_text": "fact fact-age",
    "country": "fact fact-country",
    "occupation": "fact fact-occupation",
    "campaign": "fact fact-project",
}
PROMPT_CLASS = "survey-prompt"
ANSWER_CLASS = "survey-answer"
AMOUNT_CLASS = "transfer-amount-content"
TIME_CLASS = "phase-time"
SURVEY_PATTERN = r"payment_[0-9]{1,2}"

# Scope 0 is the document, 1-4 the fact boxes (in FACT_SCOPES order), 5 any element with an id.
PROFILE_SCOPES = (
    Scope(None, None, (NAME_CLASS, COMPLETED_CLASS)),
    *(Scope("class", value, (FACT_CONTENT,)) for value in FACT_SCOPES.values()),
    Scope("id", None, (PROMPT_CLASS, ANSWER_CLASS, AMOUNT_CLASS, TIME_CLASS)),
)
_CONTAINER_SCOPE = len(PROFILE_SCOPES) - 1


def _record(scopes: Column, index: int) -> Column:
    return F.get(F.filter(scopes, lambda s: s["scope"] == index), 0)


def _texts(record: Column, cls: str) -> Column:
    return F.transform(F.filter(record["items"], lambda i: i["cls"] == cls), lambda i: i["text"])


def _first_text(record: Column, cls: str) -> Column:
    return F.get(F.filter(record["items"], lambda i: i["cls"] == cls), 0)["text"]


def usable_pages(df: DataFrame, html_col: str = "html") -> DataFrame:
    """Rows with non-empty html that is not the not-found page."""
    return df.filter(pages.is_usable_html(html_col))


def discovered_surveys(html: Column | str, pattern: str = SURVEY_PATTERN) -> Column:
    """'enrollment' plus each distinct 'payment_N' (one or two digits by default) in the raw html."""
    html = F.col(html) if isinstance(html, str) else html
    found = F.array_distinct(F.regexp_extract_all(html, F.lit(pattern), 0))
    return F.array_append(found, F.lit("enrollment"))


def parse_profiles(df: DataFrame, keep: list[str]) -> DataFrame:
    """Parse each page once: ``keep`` columns, ``discovered`` and the profile fields.

    Output columns: keep, discovered, name, age_text, age, country,
    occupation, campaign, completed, containers, parse_error.
    """
    staged = df.select(*keep, discovered_surveys("html", r"payment_[0-9]+").alias("discovered"), "html")
    parsed = parse_pages(staged, PROFILE_SCOPES, keep=keep + ["discovered"])
    scopes = F.col("scopes")
    root = _record(scopes, 0)
    fields = {"name": _first_text(root, NAME_CLASS)}
    for i, column in enumerate(FACT_SCOPES, start=1):
        fields[column] = _first_text(_record(scopes, i), FACT_CONTENT)
    return parsed.select(
        *keep,
        "discovered",
        fields["name"].alias("name"),
        fields["age_text"].alias("age_text"),
        age_value(fields["age_text"]).alias("age"),
        fields["country"].alias("country"),
        fields["occupation"].alias("occupation"),
        fields["campaign"].alias("campaign"),
        F.exists(root["items"], lambda i: i["cls"] == COMPLETED_CLASS).alias("completed"),
        F.filter(scopes, lambda s: s["scope"] == _CONTAINER_SCOPE).alias("containers"),
        "parse_error",
    )


def age_value(age_text: Column) -> Column:
    """The age text as an integer; NULL when absent or not an integer."""
    return F.when(age_text.rlike(r"^[+-]?[0-9]+$"), (age_text).try_cast("bigint"))


def survey_array(compat: bool = False) -> Column:
    """Per page, one struct per discovered survey with its container's texts.

    The container is the element whose id equals the survey name; with
    ``compat=True`` it is the first whose id contains the name, so
    'payment_1' may select 'payment_12'.  Fields: survey, payment,
    has_container, time_text, amount_text, questions, answers.  Built with
    ``transform`` so page-level checks need no regrouping.
    """
    def matches(value: Column, survey: Column) -> Column:
        return value.contains(survey) if compat else value == survey

    empty = F.array().cast("array<string>")

    def one(s: Column) -> Column:
        c = F.get(F.filter("containers", lambda k: matches(k["value"], s)), 0)
        return F.struct(
            s.alias("survey"),
            surveys.payment_number(s, compat=compat).alias("payment"),
            c.isNotNull().alias("has_container"),
            _first_text(c, TIME_CLASS).alias("time_text"),
            _first_text(c, AMOUNT_CLASS).alias("amount_text"),
            F.coalesce(_texts(c, PROMPT_CLASS), empty).alias("questions"),
            F.coalesce(_texts(c, ANSWER_CLASS), empty).alias("answers"),
        )

    return F.transform("discovered", one)


def survey_rows(parsed: DataFrame, keep: list[str], compat: bool = False) -> DataFrame:
    """One row per page row and discovered survey (see :func:`survey_array`)."""
    return parsed.select(*keep, F.inline(survey_array(compat)))


def with_survey_values(rows: DataFrame, as_of: str = "fetched_at", compat: bool = False) -> DataFrame:
    """Add year, usdollar and localfx to survey rows."""
    return rows.withColumns({
        "year": surveys.relative_year("time_text", as_of, compat=compat),
        "usdollar": amounts.usd_amount("amount_text", compat=compat),
        "localfx": amounts.local_amount("amount_text", compat=compat),
    })


def explode_pairs(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Question/answer rows by position, up to the shorter list.

    Surveys without a year or without questions give no rows.  Adds pos,
    question, response and response_id.
    """
    q, a = F.col("questions"), F.col("answers")
    paired = F.slice(F.arrays_zip(q, a), 1, F.least(F.size(q), F.size(a)))
    out = (
        rows.filter(F.col("year").isNotNull() & (F.size(q) > 0))
        .select(*keep, "survey", "payment", "year", "usdollar", "localfx", F.posexplode(paired).alias("pos", "pair"))
    )
    return out.select(
        *keep, "survey", "pos",
        surveys.response_id("recipient_id", "survey", F.col("pair")["answers"]).alias("response_id"),
        "year", "payment", "usdollar", "localfx",
        F.col("pair")["questions"].alias("question"),
        F.col("pair")["answers"].alias("response"),
    )


RESPONSE_COLUMNS = ["response_id", "recipient_id", "year", "payment", "usdollar", "localfx", "question", "response"]
RECIPIENT_COLUMNS = ["recipient_id", "name", "age", "country", "occupation", "completed", "campaign", "last_updated"]


def validation_reason(name: str = "name", campaign: str = "campaign", country: str = "country",
                      age_text: str = "age_text") -> Column:
    """First failed check of a recipient record, or NULL when it is valid."""
    nm = F.col(name)
    return (
        F.when(nm.isNull() | (nm == ""), F.lit("missing_name"))
        .when(F.col(campaign).isNull(), F.lit("missing_campaign"))
        .when(F.col(country).isNull(), F.lit("missing_country"))
        .when(F.col(age_text).isNotNull() & age_value(F.col(age_text)).isNull(), F.lit("bad_age"))
    )
