"""Plan checks: pruning, pushdown, single-pass audits and no Python in the plans."""

from __future__ import annotations

import re

from labormart.plans import pipeline
from labormart.plans import queries as q
from labormart.sources.tables import read_postings, read_stats
from tests.compare import plan_text


# The named jobs store these results and read them back, which would hide the plans behind them.
def enriched(spark, tables):
    return pipeline.enriched(read_postings(spark, tables), read_stats(spark, tables))


def ranked(spark, tables):
    return pipeline.ranked(read_postings(spark, tables), read_stats(spark, tables))


def top_jobs(spark, tables):
    return pipeline.top_jobs(ranked(spark, tables))


def supply_demand(spark, tables):
    return pipeline.supply_demand(read_postings(spark, tables), read_stats(spark, tables))


def contract_profile(spark, tables):
    return pipeline.contract_profile(ranked(spark, tables))


BATCH = [
    q.silver_valid_postings,
    enriched,
    ranked,
    top_jobs,
    supply_demand,
    contract_profile,
    q.validation_funnel,
    q.serve_top_jobs,
    q.report_top_titles,
    q.join_fanout_audit,
]


def test_no_python_evaluation(spark, sf001):
    for job in BATCH:
        plan = plan_text(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_ranking_reads_only_needed_columns(spark, sf001):
    plan = plan_text(ranked(spark, sf001))
    assert "ReadSchema: struct<Salary_Range:string,Country:string,Work_Type:string,Job_Posting_Date:string,Job_Title:string>" in plan
    assert "PushedFilters: [In(Work_Type" in plan


def test_funnel_scans_postings_once(spark, sf001):
    plan = plan_text(q.validation_funnel(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1


def test_small_sides_are_broadcast(spark, sf001):
    # The executed (adaptive) plan: every small side ends up broadcast.
    for job in (enriched, ranked, supply_demand, q.title_share_by_country):
        df = job(spark, sf001)
        df.collect()
        final = plan_text(df).split("== Initial Plan ==")[0]
        assert "BroadcastHashJoin" in final, job.__name__
        assert "SortMergeJoin" not in final, job.__name__


def test_fan_out_rows_are_not_built_for_marts(spark, sf001):
    # The ranked groups and marts join per-key aggregates, never raw statistics rows.
    for job in (ranked, supply_demand, top_jobs):
        plan = plan_text(job(spark, sf001))
        assert "date_periode" not in plan, job.__name__
