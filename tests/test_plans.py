"""Plan shape: no Python in the dashboard queries, one parse per page, pruned scans."""

from gleaner import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dashboard_queries_have_no_python_stage(spark, sf0001):
    for name in ("explore_word_counts", "word_counts", "top_words_by_campaign_gender", "rebuild_aggregate",
                 "explore_cloud", "facet_values", "amount_domain", "response_facts"):
        plan = _plan(getattr(jobs, name)(spark, sf0001))
        for python_node in ("MapInArrow", "MapInPandas", "ArrowEvalPython", "BatchEvalPython"):
            assert python_node not in plan, (name, python_node)


def test_ingestion_parses_each_page_once(spark, sf0001):
    for name in ("ingest_new_responses", "ingest_recipient_details", "profile_status", "survey_status"):
        assert _plan(getattr(jobs, name)(spark, sf0001)).count("MapInArrow") == 1, name


def test_month_filter_and_projection_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.ingest_new_responses(spark, sf0001, month="202612"))
    scans = [line for line in plan.splitlines() if "profile_pages" in line and "FileScan" in line]
    assert scans and all("EqualTo(snapshot_month,202612)" in s for s in scans)
    assert all("url" not in s.split("ReadSchema")[1] for s in scans)


def test_word_count_scan_reads_only_the_answer(spark, sf0001):
    plan = _plan(jobs.word_counts(spark, sf0001))
    scans = [line for line in plan.splitlines() if "survey_responses" in line and "FileScan" in line]
    assert scans and all("ReadSchema: struct<recipient_id:bigint,response:string>" in s for s in scans)
