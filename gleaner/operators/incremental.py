"""What is already stored, what is new, and the newest version of each recipient.

All per-recipient state is aggregated once by ``recipient_id`` so that the
joins with freshly parsed pages share one hash partitioning: the window that
picks each recipient's latest page, the state join and the survey filters run
without further shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gleaner.functions import pages as page_fns
from gleaner.functions import surveys
from gleaner.operators import extract

DETAIL_COLUMNS = ["name", "age", "country", "occupation", "completed", "campaign"]


def version_order() -> Column:
    """Ascending key whose minimum is the row a compaction keeps.

    Latest last_updated first; on ties completed true first; then age,
    country, occupation, name, campaign ascending with NULL first, so exact
    repeats collapse.
    """
    return F.struct(
        (-F.unix_micros("last_updated")).alias("t"),
        (~F.col("completed")).alias("not_completed"),
        "age", "country", "occupation", "name", "campaign",
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per recipient_id: its newest version (see :func:`version_order`).

    An aggregation with map-side partial ``min_by``, so many versions of one
    recipient combine before the shuffle.
    """
    cols = extract.RECIPIENT_COLUMNS
    best = F.min_by(F.struct(*cols), version_order())
    return versions.groupBy("recipient_id").agg(best.alias("v")).select(*[F.col("v")[c].alias(c) for c in cols])


def completed_ids(versions: DataFrame) -> DataFrame:
    """Distinct recipient ids with any version marked completed."""
    return versions.filter(F.col("completed")).select("recipient_id").distinct()


def loaded_surveys(responses: DataFrame) -> DataFrame:
    """Distinct (recipient_id, payment) already loaded, with the survey key."""
    return (
        responses.select("recipient_id", "payment").distinct()
        .withColumn("survey_key", surveys.survey_key("recipient_id", "payment"))
    )


_VERSION_TYPE = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("age", T.LongType()),
    T.StructField("country", T.StringType()), T.StructField("occupation", T.StringType()),
    T.StructField("completed", T.BooleanType()), T.StructField("campaign", T.StringType()),
])


def recipient_state(versions: DataFrame, responses: DataFrame, compat: bool = False) -> DataFrame:
    """Per recipient_id: any_completed, latest stored details, loaded payments.

    One union and one aggregation, so the state arrives hash-partitioned by
    recipient_id.  Columns: recipient_id, any_completed, stored (struct or
    NULL), loaded (array of payments, possibly empty).
    """
    v = versions.select(
        "recipient_id",
        F.col("completed").alias("c"),
        F.struct(*DETAIL_COLUMNS).alias("ver"),
        version_order().alias("k"),
        F.lit(None).cast("bigint").alias("payment"),
    )
    r = responses.select(
        "recipient_id",
        F.lit(None).cast("boolean").alias("c"),
        F.lit(None).cast(_VERSION_TYPE).alias("ver"),
        F.lit(None).cast(v.schema["k"].dataType).alias("k"),
        "payment",
    )
    return v.unionByName(r).groupBy("recipient_id").agg(
        F.coalesce(F.bool_or("c"), F.lit(False)).alias("any_completed"),
        F.min_by("ver", "k").alias("stored"),
        F.collect_set("payment").alias("loaded"),
    )


def latest_page(df: DataFrame, order: list[Column]) -> DataFrame:
    """Keep the first row per recipient_id by ``order``.

    A top-1 window: Spark applies the limit within each map task before the
    shuffle, so repeated fetches of one recipient are cut early.
    """
    w = F.row_number().over(Window.partitionBy("recipient_id").orderBy(*order))
    return df.withColumn("_rn", w).filter(F.col("_rn") == 1).drop("_rn")


PAGE_KEEP = ["recipient_id", "snapshot_month", "fetched_at", "page_key"]


def month_profiles(pages: DataFrame, month: str) -> DataFrame:
    """The month's usable pages, parsed once, latest successful fetch per recipient.

    A failed fetch or an error page never hides an earlier good page. The month filter reaches the Parquet scan; not-found and empty pages are
    dropped before the Python parser.  Parsing happens before the per-recipient
    shuffle so that only extracted fields, not raw html, cross the network.
    Ties on fetched_at are broken by a hash of the html.
    """
    month_pages = extract.usable_pages(pages.filter((F.col("snapshot_month") == F.lit(month)) & page_fns.is_fetched()))
    month_pages = month_pages.withColumn("page_key", F.xxhash64("html"))
    parsed = extract.parse_profiles(month_pages, PAGE_KEEP)
    return latest_page(parsed, [F.col("fetched_at").desc(), F.col("page_key")])


def _not_loaded(payment: Column) -> Column:
    return ~F.coalesce(F.array_contains(F.col("loaded"), payment), F.lit(False))


def extraction(pages: DataFrame, versions: DataFrame, responses: DataFrame, month: str,
               compat: bool = False, skip_completed: bool = True, skip_loaded: bool = True) -> DataFrame:
    """Per recipient of the month: parsed page joined to stored state.

    Adds ``reason`` (why the page is rejected, NULL when accepted),
    ``surveys`` (see :func:`extract.survey_array`, with ``new`` marking
    surveys not yet loaded) and ``stored``/``loaded`` state.
    """
    profiles = month_profiles(pages, month)
    state = recipient_state(versions, responses)
    joined = profiles.join(state, "recipient_id", "left").withColumns({
        "any_completed": F.coalesce("any_completed", F.lit(False)),
        "loaded": F.coalesce("loaded", F.array().cast("array<bigint>")),
    })
    arr = extract.survey_array(compat)
    new_flag = (lambda s: _not_loaded(s["payment"])) if skip_loaded else (lambda s: F.lit(True))
    joined = joined.withColumn(
        "surveys", F.transform(arr, lambda s: s.withField("new", new_flag(s)))
    )
    reason = extract.validation_reason()
    if compat:
        reason = F.coalesce(reason, _compat_rejection(F.col("surveys")))
    if skip_completed:
        reason = F.when(F.col("any_completed"), F.lit("skipped")).otherwise(reason)
    return joined.withColumn("reason", reason)


def _compat_rejection(surveys_col: Column) -> Column:
    """The whole-profile failures of the legacy parser, for compat mode.

    Any survey name without a 1-9 digit run; or any not-yet-loaded survey
    without a container, without a time element, or whose time names a unit
    but holds no 1-9 digit run ('a year ago').
    """
    unit = r"(year|month|day|hour)"

    def bad(s: Column) -> Column:
        t = s["time_text"]
        return s["payment"].isNull() | (
            s["new"] & (~s["has_container"] | t.isNull() | (t.rlike(unit) & ~t.rlike("[1-9]")))
        )

    return F.when(F.exists(surveys_col, bad), F.lit("survey_error"))


def new_responses(ext: DataFrame, compat: bool = False) -> DataFrame:
    """Response rows of accepted pages' not-yet-loaded surveys."""
    accepted = ext.filter(F.col("reason").isNull())
    rows = accepted.select("recipient_id", "fetched_at", F.inline(F.filter("surveys", lambda s: s["new"])))
    rows = extract.with_survey_values(rows, compat=compat)
    return extract.explode_pairs(rows, ["recipient_id"]).select(*extract.RESPONSE_COLUMNS)


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def changed_details(ext: DataFrame, compat: bool = False) -> DataFrame:
    """Recipient rows to append: accepted pages that have a not-yet-loaded
    survey, or are new, or whose details differ from the latest stored row
    (NULL equal to NULL).  ``compat=True`` keeps only the first reason."""
    accepted = ext.filter(F.col("reason").isNull())
    has_new = F.exists("surveys", lambda s: s["has_container"] & _not_loaded(s["payment"]))
    keep = has_new
    if not compat:
        stored = F.col("stored")
        differs = F.lit(False)
        for c in DETAIL_COLUMNS:
            differs = differs | ~_same(F.col(c), stored[c])
        keep = has_new | stored.isNull() | differs
    return _versions(accepted.filter(keep))


def all_details(ext: DataFrame) -> DataFrame:
    """The recipient row of every accepted page, changed or not."""
    return _versions(ext.filter(F.col("reason").isNull()))


def _versions(ext: DataFrame) -> DataFrame:
    return ext.select(
        "recipient_id", "name", "age", "country", "occupation", "completed", "campaign",
        F.col("fetched_at").alias("last_updated"),
    )


def rejected_profiles(ext: DataFrame) -> DataFrame:
    """Pages of the month that were not accepted, with the reason (completed recipients excluded)."""
    return ext.filter(F.col("reason").isNotNull() & (F.col("reason") != "skipped")).select(
        "recipient_id", "snapshot_month", "fetched_at", "reason"
    )


def id_frontier(spark: SparkSession, start: int, end: int, step: int, batch_size: int = 100,
                url_template: str | None = None) -> DataFrame:
    """Ids start, start+step, ... below end, with batch number and URL."""
    ids = spark.range(start, end, step).withColumnRenamed("id", "recipient_id")
    batch = F.floor((F.col("recipient_id") - F.lit(start)) / F.lit(step * batch_size)).cast("bigint")
    out = ids.withColumn("batch", batch)
    if url_template is None:
        return out.withColumn("url", F.lit(None).cast("string"))
    head, _, tail = url_template.partition("{id}")
    return out.withColumn("url", F.concat(F.lit(head), F.col("recipient_id").cast("string"), F.lit(tail)))


def pending_profiles(frontier: DataFrame, versions: DataFrame, only_update: bool = True) -> DataFrame:
    """Frontier ids minus ids with any completed version (when ``only_update``)."""
    if not only_update:
        return frontier
    return frontier.join(completed_ids(versions), "recipient_id", "left_anti")


def attach_pages(pending: DataFrame, pages: DataFrame, month: str) -> DataFrame:
    """Each pending id's latest page row of the month (or none), and no_file."""
    month_pages = pages.filter(F.col("snapshot_month") == F.lit(month)).select("recipient_id", "fetched_at", "html")
    month_pages = month_pages.join(pending.select("recipient_id"), "recipient_id", "left_semi")
    latest = latest_page(month_pages, [F.col("fetched_at").desc(), F.col("html").asc_nulls_last()])
    out = pending.select("recipient_id", "batch").join(latest, "recipient_id", "left")
    no_file = F.col("html").isNull() | (F.length("html") == 0)
    return out.select("recipient_id", "batch", "fetched_at", "html", no_file.alias("no_file"))


def pending_surveys(discovered: DataFrame, responses: DataFrame) -> DataFrame:
    """Discovered surveys whose (recipient_id, payment) is not loaded; repeats kept."""
    loaded = responses.select("recipient_id", "payment").distinct()
    kept = discovered.join(loaded, ["recipient_id", "payment"], "left_anti")
    return kept.select(*discovered.columns, surveys.survey_key("recipient_id", "payment").alias("survey_key"))


def history_intervals(versions: DataFrame) -> DataFrame:
    """Validity intervals of each recipient's distinct versions.

    Ordered so that the last row is the one :func:`latest_versions` keeps.
    """
    order = [
        F.col("last_updated").asc(), F.col("completed").asc(),
        *[F.col(c).desc_nulls_last() for c in ["age", "country", "occupation", "name", "campaign"]],
    ]
    w = Window.partitionBy("recipient_id").orderBy(*order)
    d = versions.distinct()
    nxt = F.lead("last_updated").over(w)
    return d.select(
        "recipient_id", "name", "age", "country", "occupation", "completed", "campaign",
        F.col("last_updated").alias("valid_from"),
        nxt.alias("valid_to"),
        F.lead(F.lit(1)).over(w).isNull().alias("is_current"),
    )
