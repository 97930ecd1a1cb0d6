"""Outcome statuses of pages and surveys, and the ingestion reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.functions import pages as page_fns
from gleaner.functions import surveys as survey_fns
from gleaner.operators import extract, incremental

SURVEY_STATUSES = ["scraped", "skipped", "time_parsing_error", "no_questions", "unknown_error"]
PROFILE_STATUSES = ["parsed", "no_updates", "skipped", "no_file", "request_error", "no_profile", "unknown_error"]


def survey_status_expr(s: Column, loaded: Column, year: Column) -> Column:
    """First matching status of one survey struct of :func:`extract.survey_array`."""
    is_loaded = F.coalesce(F.array_contains(loaded, s["payment"]), F.lit(False))
    return (
        F.when(is_loaded, F.lit("skipped"))
        .when(~s["has_container"], F.lit("unknown_error"))
        .when(s["time_text"].isNull() | year.isNull(), F.lit("time_parsing_error"))
        .when(F.size(s["questions"]) == 0, F.lit("no_questions"))
        .when(F.size(s["answers"]) == 0, F.lit("unknown_error"))
        .otherwise(F.lit("scraped"))
    )


def _loaded_by_recipient(responses: DataFrame) -> DataFrame:
    return responses.groupBy("recipient_id").agg(F.collect_set("payment").alias("loaded"))


def parsed_usable_pages(pages: DataFrame) -> DataFrame:
    """All usable page rows (any month), parsed once, repeats kept."""
    keep = ["recipient_id", "snapshot_month", "fetched_at"]
    return extract.parse_profiles(extract.usable_pages(pages.select(*keep, "html")), keep)


def page_surveys(parsed: DataFrame, responses: DataFrame) -> DataFrame:
    """Per parsed page: ``statuses`` array of (survey, payment, status) plus page fields."""
    joined = parsed.join(_loaded_by_recipient(responses), "recipient_id", "left").withColumn(
        "loaded", F.coalesce("loaded", F.array().cast("array<bigint>"))
    )
    arr = extract.survey_array()

    def one(s: Column) -> Column:
        year = survey_fns.relative_year(s["time_text"], F.col("fetched_at"))
        return F.struct(s["survey"].alias("survey"), s["payment"].alias("payment"),
                        survey_status_expr(s, F.col("loaded"), year).alias("status"))

    return joined.withColumn("statuses", F.transform(arr, one))


def survey_status(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per usable page row and discovered survey, with its status."""
    per_page = page_surveys(parsed_usable_pages(pages), responses)
    return per_page.select("recipient_id", "snapshot_month", "fetched_at", F.inline("statuses"))


def profile_report(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Per distinct (recipient_id, snapshot_month, fetched_at): survey counts by status,
    the sorted scraped survey names and the missing-field flags."""
    per_page = page_surveys(parsed_usable_pages(pages), responses)
    rows = per_page.select(
        "recipient_id", "snapshot_month", "fetched_at",
        F.col("age_text").isNull().alias("missing_age"),
        F.col("country").isNull().alias("missing_country"),
        F.col("occupation").isNull().alias("missing_occupation"),
        F.inline("statuses"),
    ).dropDuplicates(["recipient_id", "snapshot_month", "fetched_at", "survey", "status",
                      "missing_age", "missing_country", "missing_occupation"])
    st = F.col("status")
    return rows.groupBy("recipient_id", "snapshot_month", "fetched_at").agg(
        F.count_if(st == "scraped").alias("n_scraped"),
        F.count_if(st == "skipped").alias("n_skipped"),
        F.count_if(st == "time_parsing_error").alias("n_time_error"),
        F.count_if(st == "no_questions").alias("n_no_questions"),
        F.count_if(st == "unknown_error").alias("n_unknown_error"),
        F.sort_array(F.collect_list(F.when(st == "scraped", F.col("survey")))).alias("scraped_surveys"),
        F.bool_or("missing_age").alias("missing_age"),
        F.bool_or("missing_country").alias("missing_country"),
        F.bool_or("missing_occupation").alias("missing_occupation"),
    )


def _profile_status_rows(pages: DataFrame, versions: DataFrame, responses: DataFrame) -> DataFrame:
    """Every page row with its status, survey counts (scraped, skipped) and key columns."""
    keep = ["recipient_id", "snapshot_month", "fetched_at"]
    flags = {"no_html": F.col("html").isNull(), "empty_html": F.coalesce(F.length("html") == 0, F.lit(False)),
             "not_found": F.coalesce(page_fns.is_not_found("html"), F.lit(False))}
    base = pages.select(*keep, "fetch_error", F.xxhash64("html").alias("page_key"),
                        *[flag.alias(name) for name, flag in flags.items()],
                        F.when(page_fns.is_usable_html("html"), F.col("html")).otherwise("").alias("html"))
    # Unusable pages go through the parser as empty ones, so the table is read once.
    parsed = extract.parse_profiles(base, [*keep, "fetch_error", "page_key", *flags])
    usable = ~(F.col("no_html") | F.col("empty_html") | F.col("not_found"))

    def surveys_with(status: str) -> Column:
        n = F.size(F.filter("statuses", lambda s: s["status"] == status))
        return F.when(usable, n).otherwise(0).cast("bigint")

    rows = page_surveys(parsed, responses).select(
        *keep, "page_key", "fetch_error", *flags,
        (F.col("name").isNull() | F.col("campaign").isNull()
         | ~F.exists(extract.survey_array(), lambda s: s["has_container"])).alias("broken"),
        F.forall(extract.survey_array(), lambda s: ~s["has_container"] | F.array_contains("loaded", s["payment"])).alias("all_loaded"),
        surveys_with("scraped").alias("n_scraped"), surveys_with("skipped").alias("n_skipped"),
    )
    done = incremental.completed_ids(versions).withColumn("is_completed", F.lit(True))
    rows = rows.join(done, "recipient_id", "left")
    status = (
        F.when(F.coalesce("is_completed", F.lit(False)), F.lit("skipped"))
        .when(F.col("no_html") | F.col("fetch_error").isNotNull(), F.lit("request_error"))
        .when(F.col("empty_html"), F.lit("no_file"))
        .when(F.col("not_found"), F.lit("no_profile"))
        .when(F.col("broken"), F.lit("unknown_error"))
        .when(F.col("all_loaded"), F.lit("no_updates"))
        .otherwise(F.lit("parsed"))
    )
    return rows.withColumn("status", status)


def profile_status(pages: DataFrame, versions: DataFrame, responses: DataFrame) -> DataFrame:
    """One status per page row, for the ingestion report."""
    return _profile_status_rows(pages, versions, responses).select(
        "recipient_id", "snapshot_month", "fetched_at", "status"
    )


def batch_report(frontier: DataFrame, pages: DataFrame, versions: DataFrame, responses: DataFrame,
                 month: str) -> DataFrame:
    """Per frontier batch: profile counts per status and survey totals.

    Each id's status is that of its latest page of the month, or 'no_file'.
    """
    month_pages = pages.filter(F.col("snapshot_month") == F.lit(month))
    month_pages = month_pages.join(frontier.select("recipient_id"), "recipient_id", "left_semi")
    rows = _profile_status_rows(month_pages, versions, responses)
    latest = incremental.latest_page(rows, [F.col("fetched_at").desc(), F.col("page_key").asc_nulls_last()])
    ids = frontier.select("recipient_id", "batch").join(
        latest.select("recipient_id", "status", "n_scraped", "n_skipped"), "recipient_id", "left"
    )
    st = F.coalesce(F.col("status"), F.lit("no_file"))
    aggs = [F.count(F.lit(1)).alias("n_ids")]
    for s in PROFILE_STATUSES:
        aggs.append(F.count_if(st == s).alias(f"n_{s}"))
    aggs += [
        F.coalesce(F.sum("n_scraped"), F.lit(0)).cast("bigint").alias("surveys_scraped"),
        F.coalesce(F.sum("n_skipped"), F.lit(0)).cast("bigint").alias("surveys_skipped"),
    ]
    return ids.groupBy("batch").agg(*aggs)
