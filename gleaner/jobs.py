"""Runnable jobs: each takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame.

Jobs that write build a :class:`~gleaner.tables.TableStore` in a fresh
folder under the session's checkpoint root, layered on the input folder, so
the input is never modified and nothing is copied up front.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner import schemas
from gleaner.functions import amounts, pages as page_fns, surveys, text
from gleaner.operators import aggregate, analytics, cloud, explore, extract, incremental, status, words
from gleaner.reference_data import stop_word_list
from gleaner.session import spread
from gleaner.tables import read_table

DEFAULT_MONTH = "202612"
PREVIOUS_MONTH = "202611"
# The id space of profile pages: ids start at 158000 and step by 10.
FRONTIER_START = 158000
FRONTIER_END = 220000
FRONTIER_STEP = 10
BATCH_SIZE = 100
PROFILE_URL = "https://profiles.example.org/recipients/{id}"


# Tables whose rows carry heavy per-row work (pages to parse, answers to tokenise).
_SPREAD = {"profile_pages", "survey_responses"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder with its fixed schema; page and answer tables are spread for parallel work."""
    df = read_table(spark, folder, name)
    return spread(df, "recipient_id") if name in _SPREAD else df


def stop_words_of(spark: SparkSession, folder: str, lower: bool = False) -> list[str]:
    """The stop-word list of the folder's stop_words table (optionally lower-cased)."""
    return stop_word_list(table(spark, folder, "stop_words"), lower=lower)


# -- extraction --------------------------------------------------------------

def drop_not_found(spark: SparkSession, folder: str) -> DataFrame:
    """Profile page rows without the not-found sentence (NULL html kept)."""
    p = table(spark, folder, "profile_pages")
    return p.filter(~F.coalesce(page_fns.is_not_found("html"), F.lit(False)))


def select_texts(spark: SparkSession, folder: str, html_class: str = "survey-answer",
                 container: str | None = None) -> DataFrame:
    """Texts of all elements of ``html_class`` (inside element id ``container``), per page."""
    from gleaner.operators.html import Scope, parse_pages

    p = table(spark, folder, "profile_pages").filter(F.col("html").isNotNull())
    scope = Scope("id", container, (html_class,)) if container else Scope(None, None, (html_class,))
    parsed = parse_pages(p.select("recipient_id", "fetched_at", "html"), (scope,), keep=["recipient_id", "fetched_at"])
    first = F.get(F.col("scopes"), 0)
    texts = F.coalesce(F.transform(first["items"], lambda i: i["text"]), F.array().cast("array<string>"))
    texts = F.when(F.col("parse_error").isNull(), texts)
    return parsed.select("recipient_id", "fetched_at", texts.alias("texts"), F.col("parse_error").alias("error"))


def _usable(spark, folder):
    return extract.usable_pages(table(spark, folder, "profile_pages"))


def discover_surveys(spark: SparkSession, folder: str) -> DataFrame:
    """enrollment plus each distinct payment_N string of every usable page row."""
    d = _usable(spark, folder).select("recipient_id", "fetched_at",
                                      F.explode(extract.discovered_surveys("html")).alias("survey"))
    return d.withColumn("payment", surveys.payment_number("survey"))


def _surveys(spark, folder, compat=False):
    keep = ["recipient_id", "fetched_at"]
    parsed = extract.parse_profiles(_usable(spark, folder).select(*keep, "html"), keep)
    return extract.survey_rows(parsed, keep, compat=compat).filter(F.col("has_container"))


def extract_surveys(spark: SparkSession, folder: str) -> DataFrame:
    """Per page row and survey container: prompts, answers, first amount and time texts."""
    return _surveys(spark, folder).select("recipient_id", "fetched_at", "survey", "time_text", "amount_text",
                                          "questions", "answers")


def payment_number(spark: SparkSession, folder: str) -> DataFrame:
    """Payment number of each extracted survey container: enrollment 0, payment_N N."""
    return _surveys(spark, folder).select("recipient_id", "fetched_at", "survey", "payment")


def payment_number_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Payment number with the legacy rule: the first run of the digits 1-9 (payment_10 is 1)."""
    s = _surveys(spark, folder)
    payment = surveys.payment_number("survey", compat=True).alias("payment")
    return s.select("recipient_id", "fetched_at", "survey", payment)


def survey_key(spark: SparkSession, folder: str) -> DataFrame:
    """Survey identity '<recipient_id>_<payment>' of each extracted survey container."""
    key = surveys.survey_key("recipient_id", "payment").alias("survey_key")
    return _surveys(spark, folder).select("recipient_id", "survey", key)


def usd_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Dollar amount of each extracted survey: the figure after the first '$', commas removed."""
    return _surveys(spark, folder).select("recipient_id", "survey", "amount_text",
                                          amounts.usd_amount("amount_text").alias("usdollar"))


def usd_amount_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Dollar amount with the legacy rule: only the digits 1-9 after a '$'."""
    return _surveys(spark, folder).select("recipient_id", "survey", "amount_text",
                                          amounts.usd_amount("amount_text", compat=True).alias("usdollar"))


def local_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Local-currency amount of each extracted survey: the first number before any '$'."""
    return _surveys(spark, folder).select("recipient_id", "survey", "amount_text",
                                          amounts.local_amount("amount_text").alias("localfx"))


def local_amount_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Local amount with the legacy rule: the first digit run anywhere."""
    return _surveys(spark, folder).select("recipient_id", "survey", "amount_text",
                                          amounts.local_amount("amount_text", compat=True).alias("localfx"))


def relative_year(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar year of each extracted survey from its relative time text and the fetch time."""
    return _surveys(spark, folder).select("recipient_id", "fetched_at", "survey", "time_text",
                                          surveys.relative_year("time_text", "fetched_at").alias("year"))


def explode_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Question/answer rows of every extracted survey, with pos and response_id."""
    keep = ["recipient_id", "fetched_at"]
    rows = extract.with_survey_values(_surveys(spark, folder))
    return extract.explode_pairs(rows, keep).select(
        "recipient_id", "fetched_at", "survey", "pos", "response_id", "year", "payment", "usdollar", "localfx",
        "question", "response")


def response_id(spark: SparkSession, folder: str) -> DataFrame:
    """Identifier of each extracted answer: MD5 of recipient id, survey name and answer."""
    return explode_responses(spark, folder).select("recipient_id", "fetched_at", "survey", "pos", "response_id")


def extract_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Recipient fields of every usable page row."""
    keep = ["recipient_id", "fetched_at"]
    parsed = extract.parse_profiles(_usable(spark, folder).select(*keep, "html"), keep)
    return parsed.select("recipient_id", "name", "age_text", "age", "country", "occupation",
                         F.coalesce("completed", F.lit(False)).alias("completed"), "campaign",
                         F.col("fetched_at").alias("last_updated"))


def validate_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each extracted recipient row with valid and the first failed check."""
    r = extract_recipients(spark, folder).withColumn("reason", extract.validation_reason())
    return r.select("recipient_id", "last_updated", F.col("reason").isNull().alias("valid"), "reason")


def extract_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every question/answer pair of every usable page with name and campaign."""
    keep = ["recipient_id", "snapshot_month", "fetched_at"]
    parsed = extract.parse_profiles(_usable(spark, folder).select(*keep, "html"), keep)
    parsed = parsed.filter(F.col("name").isNotNull() & F.col("campaign").isNotNull())
    rows = extract.with_survey_values(extract.survey_rows(parsed, keep))
    return extract.explode_pairs(rows, keep).select("snapshot_month", "fetched_at", *extract.RESPONSE_COLUMNS)


# -- incremental ingestion (read-only views) ---------------------------------

def _extraction(spark, folder, month, compat=False, **kw):
    return incremental.extraction(table(spark, folder, "profile_pages"), table(spark, folder, "recipient_versions"),
                                  table(spark, folder, "survey_responses"), month, compat=compat, **kw)


def ingest_new_responses(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """The month's response rows not yet loaded, as the append to survey_responses."""
    return incremental.new_responses(_extraction(spark, folder, month))


def ingest_new_responses_compat(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Ingestion with the legacy parsing rules (digit runs, substring containers, whole-profile rejection)."""
    return incremental.new_responses(_extraction(spark, folder, month, compat=True), compat=True)


def ingest_recipient_details(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """The month's recipient versions to append: new, changed, or with a new survey."""
    return incremental.changed_details(_extraction(spark, folder, month))


def changed_recipients(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Recipient versions worth storing: new, changed, or with a survey not yet loaded."""
    return ingest_recipient_details(spark, folder, month)


def changed_recipients_compat(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Recipient versions kept only when a discovered survey is not yet loaded."""
    return incremental.changed_details(_extraction(spark, folder, month), compat=True)


def completed_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Recipient ids with any version marked completed (no longer fetched)."""
    return incremental.completed_ids(table(spark, folder, "recipient_versions"))


def loaded_surveys(spark: SparkSession, folder: str) -> DataFrame:
    """Surveys already loaded, by recipient and payment, with their survey key."""
    return incremental.loaded_surveys(table(spark, folder, "survey_responses"))


def distinct_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct exact recipient names, the input of the name classifier."""
    v = table(spark, folder, "recipient_versions")
    return v.select("name").filter(F.col("name").isNotNull()).distinct()


def id_frontier(spark: SparkSession, folder: str, start: int = FRONTIER_START, end: int = FRONTIER_END,
                step: int = FRONTIER_STEP, batch_size: int = BATCH_SIZE) -> DataFrame:
    """The id range to fetch, with its batch of 100 ids and profile URL."""
    return incremental.id_frontier(spark, start, end, step, batch_size, PROFILE_URL)


def frontier_end(spark: SparkSession, folder: str, step: int = FRONTIER_STEP) -> int:
    """The usual end of the id range, or just behind the largest id that has a page or a row."""
    ids = table(spark, folder, "profile_pages").select("recipient_id").union(
        table(spark, folder, "recipient_versions").select("recipient_id"))
    return max(FRONTIER_END, (ids.agg(F.max("recipient_id")).first()[0] or 0) + step)


def pending_profiles(spark: SparkSession, folder: str, start: int = FRONTIER_START, end: int | None = None,
                     step: int = FRONTIER_STEP, batch_size: int = BATCH_SIZE, only_update: bool = True) -> DataFrame:
    """Frontier ids still worth fetching."""
    end = end or frontier_end(spark, folder, step)
    frontier = incremental.id_frontier(spark, start, end, step, batch_size, PROFILE_URL)
    return incremental.pending_profiles(frontier, table(spark, folder, "recipient_versions"), only_update)


def attach_pages(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH, **frontier) -> DataFrame:
    """Each pending id's latest page of the month; no_file when there is none."""
    pending = pending_profiles(spark, folder, **frontier)
    return incremental.attach_pages(pending, table(spark, folder, "profile_pages"), month)


def pending_surveys(spark: SparkSession, folder: str) -> DataFrame:
    """Surveys found on usable pages that are not loaded yet."""
    return incremental.pending_surveys(discover_surveys(spark, folder), table(spark, folder, "survey_responses"))


def compacted_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of each recipient (computed, not written)."""
    return incremental.latest_versions(table(spark, folder, "recipient_versions"))


def recipient_history_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Validity intervals of each recipient's distinct stored versions."""
    return incremental.history_intervals(table(spark, folder, "recipient_versions"))


# -- statuses and reports ----------------------------------------------------

def survey_status(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome status of every survey discovered on every usable page."""
    return status.survey_status(table(spark, folder, "profile_pages"), table(spark, folder, "survey_responses"))


def profile_status(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome status of every fetched page, for the ingestion report."""
    return status.profile_status(table(spark, folder, "profile_pages"), table(spark, folder, "recipient_versions"),
                                 table(spark, folder, "survey_responses"))


def profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: surveys counted and listed by status, and missing-field flags."""
    return status.profile_report(table(spark, folder, "profile_pages"), table(spark, folder, "survey_responses"))


def batch_report(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH, start: int = FRONTIER_START,
                 end: int | None = None, step: int = FRONTIER_STEP, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Per batch of 100 frontier ids: pages per outcome and surveys scraped and skipped."""
    end = end or frontier_end(spark, folder, step)
    frontier = incremental.id_frontier(spark, start, end, step, batch_size)
    return status.batch_report(frontier, table(spark, folder, "profile_pages"),
                               table(spark, folder, "recipient_versions"),
                               table(spark, folder, "survey_responses"), month)


# -- facts, aggregate and dashboard ------------------------------------------

def response_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Answers of recipients whose latest name has a classified gender, with gender and campaign."""
    return aggregate.response_facts(table(spark, folder, "recipient_versions"), table(spark, folder, "name_genders"),
                                    table(spark, folder, "survey_responses"))


def _aggregate(spark, folder, compat=False):
    facts = response_facts(spark, folder)
    stops = stop_words_of(spark, folder)
    if compat:
        return aggregate.aggregate_responses_compat(facts, stops)
    return aggregate.aggregate_responses(facts, stops)


def rebuild_aggregate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The aggregate rows (computed, not written)."""
    return _aggregate(spark, folder)


def aggregate_responses_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The aggregate with the legacy rule: comma-joined answers, stop words removed afterwards."""
    return _aggregate(spark, folder, compat=True)


def cap_amount(spark: SparkSession, folder: str, cap: int = 1000) -> DataFrame:
    """The aggregate rows with a dollar amount below ``cap`` or none."""
    return explore.cap_amount(_aggregate(spark, folder), cap)


def cap_amount_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy cap, which also drops rows without an amount."""
    return explore.cap_amount(_aggregate(spark, folder), 1000, keep_null=False)


def filter_facets(spark: SparkSession, folder: str, genders=(), questions=(), campaigns=()) -> DataFrame:
    """The capped aggregate restricted to gender, question and campaign lists (empty means all)."""
    return explore.filter_facets(cap_amount(spark, folder), genders, questions, campaigns)


def filter_amount(spark: SparkSession, folder: str, min_amount: int = 1, max_amount: int | None = None,
                  compat: bool = False) -> DataFrame:
    """The capped aggregate restricted to a dollar range, only when the range narrows it."""
    capped = cap_amount(spark, folder)
    return explore.filter_amount(capped, min_amount, max_amount, compat=compat)


def filter_amount_compat(spark: SparkSession, folder: str, min_amount: int = 1,
                         max_amount: int | None = None) -> DataFrame:
    """The amount filter with the legacy lower bound of ``min_amount - 1``."""
    return filter_amount(spark, folder, min_amount, max_amount, compat=True)


def facet_values(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct genders, questions and campaigns offered as dashboard filters."""
    return explore.facet_values(cap_amount(spark, folder))


def amount_domain(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct dollar amounts of the capped aggregate and their maximum."""
    return explore.amount_domain(cap_amount(spark, folder))


def _cleaned_facts(spark, folder):
    return aggregate.cleaned_facts(response_facts(spark, folder), stop_words_of(spark, folder))


def explore_word_counts(spark: SparkSession, folder: str, selection: explore.Selection | None = None) -> DataFrame:
    """Ranked noun, verb and adjective counts of the selected aggregate text.

    Counted from the answer rows that make up the aggregate groups, which
    gives the same tokens as the concatenated text.
    """
    selection = selection or explore.Selection()
    rows = selection.apply(_cleaned_facts(spark, folder))
    counts = words.count_words(rows, "cleaned", table(spark, folder, "word_tags"))
    return words.rank_words(counts).select("word_class", "word", "n", "rank")


def top_words_by_campaign_gender(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The ``top`` nouns, verbs and adjectives per campaign and gender."""
    rows = explore.cap_amount(_cleaned_facts(spark, folder))
    counts = words.count_words(rows, "cleaned", table(spark, folder, "word_tags"), ["campaign", "gender"])
    return words.rank_words(counts, ["campaign", "gender"], top=top).select(
        "campaign", "gender", "word_class", "word", "n", "rank")


def cloud_model(spark: SparkSession, folder: str, selection: explore.Selection | None = None) -> cloud.CloudModel:
    """The word-cloud model of the selected aggregate text."""
    selection = selection or explore.Selection()
    rows = selection.apply(_cleaned_facts(spark, folder))
    return cloud.CloudModel(rows, "cleaned", stop_words_of(spark, folder, lower=True),
                            groups=aggregate.GROUP_KEYS, order=["recipient_id", "response"])


def cloud_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Word-cloud term counts of the capped aggregate, case variants and plurals merged."""
    return cloud_model(spark, folder).terms.select("term", F.col("n").cast("bigint").alias("n"))


def cloud_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Adjacent word pairs of the capped aggregate whose log-likelihood score exceeds 30."""
    return cloud_model(spark, folder).collocations().select("pair", "n", "llr")


def cloud_weights(spark: SparkSession, folder: str, max_words: int = 200) -> DataFrame:
    """The top ``max_words`` cloud terms (collocations included) weighted by the largest count."""
    return cloud_model(spark, folder).weights(max_words)


def explore_cloud(spark: SparkSession, folder: str, selection: explore.Selection | None = None,
                  max_words: int = 200) -> DataFrame:
    """Cloud weights of the selected aggregate rows."""
    return cloud_model(spark, folder, selection).weights(max_words)


# -- text operators over survey_responses ------------------------------------

def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Word-count tokens of every answer, with their positions."""
    r = table(spark, folder, "survey_responses")
    return words.token_rows(r, "response", ["response_id", "recipient_id", "payment"])


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Every answer without its stop words (exact, case-sensitive)."""
    r = table(spark, folder, "survey_responses")
    return r.select("response_id", "recipient_id", "payment", "question",
                    text.remove_stopwords("response", stop_words_of(spark, folder)).alias("cleaned"))


def pos_tag_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Every answer token with its lexicon tag (exact form, else lower case)."""
    t = words.token_rows(table(spark, folder, "survey_responses"), "response", ["response_id"])
    return words.tag_words(t, table(spark, folder, "word_tags")).select("response_id", "pos", "token", "tag")


def pos_tag_statistical(spark: SparkSession, folder: str) -> DataFrame:
    """Every answer token tagged in context by a tagger learned from the tagged sentences."""
    from gleaner.operators import tagger

    found = _stored_tagger(spark, table(spark, folder, "tagged_sentences"))
    return tagger.tag_in_context(read_table(spark, folder, "survey_responses"), found)


def _stored_tagger(spark: SparkSession, tagged: DataFrame):
    """A tagger learned from ``tagged``, stored and loaded again as other jobs would."""
    from gleaner.operators import tagger
    from gleaner.session import fresh_folder

    path = fresh_folder(spark, "tagger")
    tagger.train(tagged).save(spark, path)
    return tagger.Tagger.load(spark, path)


def train_pos_tagger(spark: SparkSession, folder: str) -> DataFrame:
    """Learn a tagger from four fifths of the tagged sentences and tag the others with it."""
    from gleaner.operators import tagger

    tagged = table(spark, folder, "tagged_sentences")
    held_out = F.col("sentence_id") % 5 == 0
    return tagger.tag_sentences(tagged.filter(held_out), _stored_tagger(spark, tagged.filter(~held_out)))


def word_class(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged answer tokens that are counted nouns, verbs or adjectives."""
    t = pos_tag_lexicon(spark, folder).withColumn("word_class", text.word_class("tag"))
    return t.filter(F.col("word_class").isNotNull())


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each noun, verb and adjective over all answers."""
    return words.count_words(table(spark, folder, "survey_responses"), "response", table(spark, folder, "word_tags"))


def top_words_per_question(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most used nouns per exact question."""
    return analytics.top_words_per_question(table(spark, folder, "survey_responses"), stop_words_of(spark, folder),
                                            table(spark, folder, "word_tags")).select("question", "word", "n", "rank")


def noun_trend_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most used nouns per survey year, with their share of the year."""
    return analytics.noun_trend_by_year(table(spark, folder, "survey_responses"), stop_words_of(spark, folder),
                                        table(spark, folder, "word_tags"))


def enrollment_vs_payment_words(spark: SparkSession, folder: str) -> DataFrame:
    """Noun use in enrollment answers against answers after payments."""
    return analytics.enrollment_vs_payment_words(table(spark, folder, "survey_responses"), stop_words_of(spark, folder),
                                                 table(spark, folder, "word_tags"))


def stop_word_share_by_question(spark: SparkSession, folder: str) -> DataFrame:
    """Share of whitespace tokens that are stop words, per question."""
    return analytics.stop_word_share_by_question(table(spark, folder, "survey_responses"), stop_words_of(spark, folder))


def response_length_by_question(spark: SparkSession, folder: str) -> DataFrame:
    """Answer length in tokens per question, with very long and empty answers."""
    return analytics.response_length_by_question(table(spark, folder, "survey_responses"))


def approx_heavy_words(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent answer words found with bounded memory, with approximate counts."""
    return analytics.approx_heavy_words(table(spark, folder, "survey_responses"))


# -- reports -----------------------------------------------------------------

def responses_by_campaign_year(spark: SparkSession, folder: str) -> DataFrame:
    """Answers, respondents and surveys per campaign, survey year and payment."""
    return analytics.responses_by_campaign_year(table(spark, folder, "recipient_versions"),
                                                table(spark, folder, "survey_responses"))


def amount_summary_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of dollar amounts per paid survey, per campaign and country."""
    return analytics.amount_summary_by_campaign(table(spark, folder, "recipient_versions"),
                                                table(spark, folder, "survey_responses"))


def gender_share_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Share of recipients by inferred gender within each campaign."""
    return analytics.gender_share_by_campaign(table(spark, folder, "recipient_versions"),
                                              table(spark, folder, "name_genders"))


def survey_coverage_per_recipient(spark: SparkSession, folder: str) -> DataFrame:
    """Per recipient: loaded surveys and answers, latest payment, gaps and completion."""
    return analytics.survey_coverage_per_recipient(table(spark, folder, "recipient_versions"),
                                                   table(spark, folder, "survey_responses"))


def duplicate_response_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Answer rows stored more than once, with their number of copies."""
    return analytics.duplicate_response_rows(table(spark, folder, "survey_responses"))


def response_id_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Answer ids that break the id formula or are shared by differing rows."""
    return analytics.response_id_audit(table(spark, folder, "survey_responses"))


def unclassified_names(spark: SparkSession, folder: str) -> DataFrame:
    """Latest names without a classified gender, and the recipients and answers they cost."""
    return analytics.unclassified_names(table(spark, folder, "recipient_versions"),
                                        table(spark, folder, "name_genders"),
                                        table(spark, folder, "survey_responses"))


def latest_page_per_recipient(spark: SparkSession, folder: str) -> DataFrame:
    """Each recipient's most recent usable page across months."""
    return analytics.latest_page_per_recipient(table(spark, folder, "profile_pages"))


def keyword_search_responses(spark: SparkSession, folder: str, word: str = "cow") -> DataFrame:
    """Answers containing ``word`` as a word, ignoring case, with the recipient's campaign."""
    return analytics.keyword_search_responses(table(spark, folder, "recipient_versions"),
                                              table(spark, folder, "survey_responses"), word)


def reconcile_surveys_with_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored surveys against those on the recipients' latest pages: missing on a side, same or changed."""
    return analytics.reconcile_surveys_with_pages(table(spark, folder, "profile_pages"), table(spark, folder, "survey_responses"))


def distinctive_words_by_campaign(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The words that each campaign's recipients use unusually often."""
    return analytics.distinctive_words_by_campaign(
        table(spark, folder, "recipient_versions"), table(spark, folder, "survey_responses"), stop_words_of(spark, folder), top)


def planned_vs_spent(spark: SparkSession, folder: str) -> DataFrame:
    """What recipients planned to do with the payments against what they spent them on, by noun."""
    return analytics.planned_vs_spent(table(spark, folder, "survey_responses"), table(spark, folder, "word_tags"),
                                      stop_words_of(spark, folder))


def noun_use_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Which things younger and older recipients speak of: the ages of those who use a noun against all others."""
    return analytics.noun_use_by_age(table(spark, folder, "survey_responses"), table(spark, folder, "recipient_versions"),
                                     table(spark, folder, "word_tags"), stop_words_of(spark, folder))


def selection_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """How many answers and respondents stand behind each simple dashboard selection."""
    return analytics.selection_sizes(explore.cap_amount(response_facts(spark, folder)))


def response_topics(spark: SparkSession, folder: str, topics: int = 8) -> DataFrame:
    """Each answer's main topic with its leading words, and the shares of all topics in the answer."""
    from gleaner.operators import topics as topic_models

    responses, stops = table(spark, folder, "survey_responses"), stop_words_of(spark, folder)
    found = topic_models.find_topics(responses, stops, topics)
    rows = topic_models.topic_shares(responses.select("response_id", "recipient_id", "payment", "response"), stops, found)
    return rows.join(F.broadcast(found.described()), "topic", "left").select(
        "response_id", "recipient_id", "payment", "topic", "top_words", "shares")


def page_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot month: fetch successes, failures, empty and not-found pages, repeats, late rows."""
    return analytics.page_fetch_health(table(spark, folder, "profile_pages"))


def new_surveys_between_months(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH,
                               prev: str = PREVIOUS_MONTH) -> DataFrame:
    """Surveys on a recipient's latest page of ``month`` missing from its latest page of ``prev``."""
    return analytics.new_surveys_between_months(table(spark, folder, "profile_pages"), month, prev)


def approx_respondents_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct respondents and surveys per campaign and year (HyperLogLog sketches)."""
    return analytics.approx_respondents_by_campaign(table(spark, folder, "recipient_versions"),
                                                    table(spark, folder, "survey_responses"))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of paid amounts per campaign."""
    return analytics.approx_amount_quantiles(table(spark, folder, "recipient_versions"),
                                             table(spark, folder, "survey_responses"))



# -- jobs that write ---------------------------------------------------------

def _store(spark: SparkSession, folder: str, label: str):
    from gleaner.session import fresh_folder
    from gleaner.tables import TableStore

    return TableStore(spark, fresh_folder(spark, label), base=folder)


def monthly_refresh(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH, refresh_gender: bool = True,
                    dry_run: bool = False) -> DataFrame:
    """Ingest the month, compact recipients, refresh genders, rebuild the aggregate."""
    from gleaner.plans import refresh

    store = _store(spark, folder, "refresh")
    return refresh.monthly_refresh(store, table(spark, folder, "profile_pages"), table(spark, folder, "name_genders"),
                                   stop_words_of(spark, folder), month, refresh_gender=refresh_gender, dry_run=dry_run)


def reload_refresh(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH, start: int | None = None,
                   end: int | None = None, only_update: bool = False, refresh_gender: bool = True,
                   dry_run: bool = False) -> DataFrame:
    """Refresh all tables for a range of recipients, reading every page again unless ``only_update``."""
    from gleaner.operators import names
    from gleaner.plans import refresh

    genders = table(spark, folder, "name_genders")
    return refresh.reload_refresh(
        _store(spark, folder, "reload"), table(spark, folder, "profile_pages"), names.table_service(genders),
        stop_words_of(spark, folder), month, start, end, only_update, refresh_gender, dry_run, known=genders)


def ensure_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create empty recipient and answer tables when absent; report their row counts."""
    from gleaner.plans import refresh

    return refresh.ensure_tables(_store(spark, folder, "tables"))


def replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace recipient_versions with its own compaction (staged, then switched)."""
    from gleaner.plans import refresh

    store = _store(spark, folder, "replace")
    refresh.compact_recipients(store)
    return store.read(refresh.RECIPIENTS)


def compact_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the newest version of each recipient and replace recipient_versions with it."""
    return replace_table(spark, folder)


def refresh_name_genders(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the distinct names, at most 100 per request, and replace the gender table."""
    from gleaner.operators import names
    from gleaner.plans import refresh

    store = _store(spark, folder, "genders")
    service = names.table_service(table(spark, folder, "name_genders"))
    refresh.refresh_name_genders(store, lambda found: refresh.classify_names(found, service))
    return store.read(refresh.GENDER)


def rebuild_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the aggregate table and replace it; returns what was written."""
    from gleaner.plans import refresh

    store = _store(spark, folder, "aggregate")
    refresh.rebuild_aggregate(store, table(spark, folder, "name_genders"), stop_words_of(spark, folder))
    return store.read(refresh.AGGREGATE)


def merge_recipient_details(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Upsert the month's recipient versions into the compacted recipient table."""
    from gleaner.plans import refresh

    store = _store(spark, folder, "merge")
    return refresh.merge_recipient_details(store, table(spark, folder, "profile_pages"), month)


def full_reload_responses(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Re-extract every survey of the month and replace those surveys' stored answers."""
    from gleaner.plans import refresh

    store = _store(spark, folder, "reload")
    return refresh.full_reload_responses(store, table(spark, folder, "profile_pages"), month)


def commit_batch(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH, dry_run: bool = False) -> DataFrame:
    """Commit the month's responses, then its recipient versions; returns the appended responses.

    A dry run returns the same rows and writes nothing.
    """
    from gleaner.plans import refresh

    store = _store(spark, folder, "commit")
    return refresh.ingest_month(store, table(spark, folder, "profile_pages"), month, dry_run=dry_run)


def batched_ingest_with_restart(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH,
                                start: int = FRONTIER_START, end: int | None = None, step: int = FRONTIER_STEP,
                                batch_size: int = BATCH_SIZE) -> DataFrame:
    """Ingest the frontier in logged batches of ``batch_size`` ids; returns appended responses with batch."""
    from gleaner.plans import refresh

    end = end or frontier_end(spark, folder, step)
    store = _store(spark, folder, "batches")
    return refresh.ingest_in_batches(spark, store, table(spark, folder, "profile_pages"), month, start, end, step,
                                     batch_size)


def export_aggregate_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the capped aggregate as TSV and return what reads back."""
    from gleaner.session import fresh_folder
    from gleaner.sources import export

    path = fresh_folder(spark, "export")
    export.write_tsv(cap_amount(spark, folder), path)
    return export.read_tsv(spark, path, schemas.AGGREGATE)


def archive_monthly_pages(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Archive all pages partitioned by month and read ``month`` back."""
    from gleaner.session import fresh_folder
    from gleaner.sources import pages as page_sources

    path = fresh_folder(spark, "archive")
    page_sources.write_archive(table(spark, folder, "profile_pages"), path)
    return page_sources.read_archive_month(spark, path, month)


def result_snapshot_word_counts(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH,
                                selection: explore.Selection | None = None) -> DataFrame:
    """explore_word_counts stored once per (month, filter setting) and served from the copy."""
    from gleaner.plans import snapshot
    from gleaner.session import checkpoint_root

    selection = selection or explore.Selection()
    settings = {**selection.as_dict(), "mode": "word_counts", "data": folder.rstrip("/")}
    key = snapshot.filter_key(month, settings)
    root = f"{checkpoint_root(spark)}/gleaner-results/word_counts"
    rows, _ = snapshot.cached_result(spark, root, month, key, lambda: explore_word_counts(spark, folder, selection))
    return rows.select("month", "filter_key", "word_class", "word", "n", "rank")


def result_snapshot_cloud(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH,
                          selection: explore.Selection | None = None, max_words: int = 200) -> DataFrame:
    """explore_cloud stored once per month and setting and served from the copy."""
    from gleaner.plans import snapshot
    from gleaner.session import checkpoint_root

    selection = selection or explore.Selection()
    settings = {**selection.as_dict(), "mode": "cloud", "max_words": max_words, "data": folder.rstrip("/")}
    root = f"{checkpoint_root(spark)}/gleaner-results/cloud"
    rows, _ = snapshot.cached_result(spark, root, month, snapshot.filter_key(month, settings),
                                     lambda: explore_cloud(spark, folder, selection, max_words))
    return rows.select("month", "term", "n", "weight")


def name_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Classifier request bodies of at most 100 distinct names."""
    from gleaner.operators import names

    return names.name_payloads(names.distinct_names(table(spark, folder, "recipient_versions")))


def stream_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running word counts over survey_responses read as a file stream."""
    from gleaner.session import fresh_folder
    from gleaner.streaming import jobs as streams

    work = fresh_folder(spark, "wordstream")
    q = streams.word_count_stream(spark, folder, table(spark, folder, "word_tags"), f"{work}/state",
                                  f"{work}/checkpoint", glob="survey_responses.parquet")
    q.awaitTermination()
    return streams.current_word_counts(spark, f"{work}/state")


def stream_response_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment of the answers per campaign and payment, over survey_responses read as a file stream."""
    from gleaner.session import fresh_folder
    from gleaner.streaming import jobs as streams

    work = fresh_folder(spark, "sentiment")
    query = streams.sentiment_stream(spark, folder, compacted_recipients(spark, folder), f"{work}/state", f"{work}/checkpoint",
                                     glob="survey_responses.parquet")
    query.awaitTermination()
    return streams.current_sentiment(spark, f"{work}/state")


def stream_ingest_pages(spark: SparkSession, folder: str) -> DataFrame:
    """New survey answers extracted from profile_pages read as a file stream."""
    from gleaner.streaming import jobs as streams

    store = _store(spark, folder, "pagestream")
    q = streams.page_ingest_stream(spark, folder, store, f"{store.root}/_checkpoint", glob="profile_pages.parquet")
    q.awaitTermination()
    return streams.streamed_responses(store)
