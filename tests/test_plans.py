"""Physical plan checks: filters reach the scans, columns are pruned, and no
Python code runs inside the queries."""

import pytest

from cliplake.operators import search as SE
from cliplake.plans import folder_jobs as FJ


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def no_python(plan: str) -> bool:
    return not any(op in plan for op in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"))


@pytest.fixture(scope="module")
def store(spark, data_dir):
    return FJ.indexed_store(spark, f"{data_dir}/sf0.01", "plans")


def test_term_filters_reach_the_postings_scan(spark, store):
    postings = store.postings()
    exact = plan_of(SE.phrase_hits(postings, SE.Phrase(("sujokegi",))))
    assert "PushedFilters: [IsNotNull(term), EqualTo(term,sujokegi)" in exact
    prefix = plan_of(SE.search_prefix(postings, "tr"))
    assert "StringStartsWith(term,tr)" in prefix
    assert "positions" not in prefix.split("ReadSchema")[1].split("\n")[0]
    st = store.stats()
    phrases = SE.query_phrases(SE.fold_words(spark, ["sujokegi", "tr"]))
    ranked = plan_of(SE.top_ranked(SE.ranked_scores(postings, phrases, st["n_docs"], st["n_tokens"]), 40))
    assert "TakeOrderedAndProject" in ranked
    assert no_python(exact) and no_python(prefix) and no_python(ranked)


def test_format_choice_reads_no_payload(spark, data_dir):
    plan = plan_of(FJ.mime_primary(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<offer_id:bigint,mime:string>" in plan
    assert "partial_max" in plan


def test_normalize_filters_formats_at_the_scan(spark, data_dir):
    plan = plan_of(FJ.offer_normalize(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [In(mime," in plan
    assert plan.count("Exchange hashpartitioning(offer_id") == 1
    assert no_python(plan)


def test_recent_and_lookup_plans(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    assert "TakeOrderedAndProject(limit=40" in plan_of(FJ.recent(spark, folder))
    assert "EqualTo(id,12)" in plan_of(FJ.get_by_id(spark, folder))
    assert "EqualTo(hash,a7d127349cc39f09)" in plan_of(FJ.get_by_hash(spark, folder))


def test_dedup_combines_map_side(spark, data_dir):
    plan = plan_of(FJ.dedup_first(spark, f"{data_dir}/sf0.01"))
    assert "partial_min" in plan
    assert "Window" not in plan
    assert no_python(plan)


def test_new_captures_probe_the_history_without_shuffling_it(spark, data_dir):
    plan = plan_of(FJ.insert_if_absent(spark, f"{data_dir}/sf0.01"))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    clips_scan = [line for line in plan.splitlines() if "FileScan" in line and "clips" in line]
    assert clips_scan and all("ReadSchema: struct<hash:string>" in line for line in clips_scan)


def test_matches_of_standing_queries_are_not_shuffled(spark):
    from cliplake.streaming import watch as WA

    captures = spark.createDataFrame([(1, "red green", "", ""), (2, "green", "", "")], "offer_id long, text string, metadata string, url string")
    captures = captures.selectExpr("*", "timestamp'2026-01-01' ts")
    queries = spark.createDataFrame([(7, "green re", 40), (8, "gr", 40), (9, "red", 40)], "query_id long, query string, max_rows int")
    found = WA.matches(captures, WA.standing_queries(queries))
    assert sorted((r.query_id, r.offer_id) for r in found.collect()) == [(7, 1), (8, 1), (8, 2), (9, 1)]
    ran = plan_of(found).split("== Initial Plan ==")[0]
    exchanges = [line for line in ran.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("query_id" in line for line in exchanges)
