"""Physical plan checks: the plans stay the ones wanted at scale."""

from __future__ import annotations

from matchday.plans import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_message_value_is_parsed_once(spark, small_dir):
    plan = _plan(catalog.dedup_matches_query(spark, small_dir))
    assert plan.count("from_json(") == 1


def test_top_k_report_uses_take_ordered(spark, small_dir):
    plan = _plan(catalog.top_scoring_teams(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_hot_path_has_no_python(spark, small_dir):
    for query in (catalog.dedup_matches_query, catalog.load_standings, catalog.match_corrections,
                  catalog.flatten_fixtures, catalog.head_to_head):
        plan = _plan(query(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = catalog.head_to_head(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ingested_at" not in plan


def test_newest_per_match_aggregates_before_the_shuffle(spark, small_dir):
    plan = _plan(catalog.dedup_matches_query(spark, small_dir))
    assert "partial_max" in plan
