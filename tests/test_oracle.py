"""Each batch job against its expected-result SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from labormart.plans import oracle_sql as sql
from labormart.plans import queries as q
from tests.compare import assert_same_bag, duck

CASES = [
    ("silver_valid_postings", q.silver_valid_postings, sql.VALID_POSTINGS_SQL),
    ("silver_valid_stats", q.silver_valid_stats, sql.VALID_STATS_SQL),
    ("silver_enriched", q.silver_enriched, sql.ENRICHED_POSTINGS_SQL),
    ("silver_ranked", q.silver_ranked, sql.RANKED_GROUPS_SQL),
    ("silver_ranked_no_fanout", q.silver_ranked_no_fanout, sql.RANKED_GROUPS_NO_FANOUT_SQL),
    ("silver_ranked_by_day", q.silver_ranked_by_day, sql.RANKED_GROUPS_BY_DAY_SQL),
    ("mart_top_jobs", q.mart_top_jobs, sql.TOP_JOBS_MART_SQL),
    ("mart_supply_demand", q.mart_supply_demand, sql.SUPPLY_DEMAND_MART_SQL),
    ("mart_contract_profile", q.mart_contract_profile, sql.CONTRACT_PROFILE_MART_SQL),
    ("mart_top_jobs_no_fanout", q.mart_top_jobs_no_fanout, sql.TOP_JOBS_MART_NO_FANOUT_SQL),
    ("mart_supply_demand_no_fanout", q.mart_supply_demand_no_fanout, sql.SUPPLY_DEMAND_MART_NO_FANOUT_SQL),
    ("mart_contract_profile_no_fanout", q.mart_contract_profile_no_fanout, sql.CONTRACT_PROFILE_MART_NO_FANOUT_SQL),
    ("top5_per_country", q.top5_per_country, sql.TOP5_PER_COUNTRY_SQL),
    ("title_totals_full", q.title_totals_full, sql.TITLE_TOTALS_SQL),
    ("country_totals_full", q.country_totals_full, sql.COUNTRY_TOTALS_SQL),
    ("stats_by_country_key", q.stats_by_country_key, sql.STATS_BY_KEY_SQL),
    ("join_fanout_audit", q.join_fanout_audit, sql.JOIN_FANOUT_AUDIT_SQL),
    ("validation_funnel", q.validation_funnel, sql.VALIDATION_FUNNEL_SQL),
    ("stats_validation_funnel", q.stats_validation_funnel, sql.STATS_VALIDATION_FUNNEL_SQL),
    ("rule_failure_counts", q.rule_failure_counts, sql.RULE_FAILURE_COUNTS_SQL),
    ("parse_posting_dates", q.parse_posting_dates, sql.POSTING_DATE_PARSES_SQL),
    ("normalize_country_keys", q.normalize_country_keys, sql.COUNTRY_KEY_SPELLINGS_SQL),
    ("jobseeker_count_cast", q.jobseeker_count_cast, sql.JOBSEEKER_COUNT_CASTS_SQL),
    ("report_top_titles", q.report_top_titles, sql.TOP_TITLES_REPORT_SQL),
    ("report_top_countries", q.report_top_countries, sql.TOP_COUNTRIES_REPORT_SQL),
    ("report_contract_mix", q.report_contract_mix, sql.CONTRACT_MIX_REPORT_SQL),
    ("serve_contract_profile", q.serve_contract_profile, sql.CONTRACT_PROFILE_SERVED_SQL),
    ("serve_top_jobs", q.serve_top_jobs, sql.TOP_JOBS_FIRST_PAGE_SQL),
    ("serve_top_jobs_country", q.serve_top_jobs_country, sql.TOP_JOBS_FRANCE_PAGE2_SQL),
    ("serve_top_jobs_country_loose", q.serve_top_jobs_country_loose, sql.TOP_JOBS_FRANCE_LOOSE_PAGE_SQL),
    ("serve_supply_demand", q.serve_supply_demand, sql.SUPPLY_DEMAND_FIRST_PAGE_SQL),
    ("page_totals_by_country", q.page_totals_by_country, sql.TOP_JOBS_PAGE_TOTALS_SQL),
    ("top_jobs_all_pages", q.top_jobs_all_pages, sql.TOP_JOBS_ALL_PAGES_SQL),
    ("top_jobs_all_snapshots", q.top_jobs_all_snapshots, sql.TOP_JOBS_ALL_SNAPSHOTS_SQL),
    ("contract_profile_all_snapshots", q.contract_profile_all_snapshots, sql.CONTRACT_PROFILE_ALL_SNAPSHOTS_SQL),
]

ORDERED = {
    "mart_top_jobs": ["country", "rank_in_country"],
    "serve_top_jobs": None,
    "serve_top_jobs_country": None,
    "serve_top_jobs_country_loose": None,
    "serve_supply_demand": None,
    "top_jobs_all_pages": None,
    "serve_contract_profile": None,
}


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, sf001, name, job, query):
    df = job(spark, sf001)
    got = df.collect()
    con = duck(sf001)
    want = con.execute(query).fetchall()
    cols = [d[0] for d in con.description]
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    assert_same_bag([tuple(r) for r in got], want, cols)
    if name in ORDERED and ORDERED[name] is None:
        # Fully ordered results: the row sequence itself must match.
        assert [tuple(r) for r in got] == [tuple(r) for r in want] or _same_modulo_float(got, want)


def _same_modulo_float(got, want) -> bool:
    from tests.compare import _norm

    return [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in want]


def test_delivery_quality_by_day(spark, sf001):
    from labormart.plans.monitoring import DELIVERY_QUALITY_BY_DAY_SQL

    df = q.delivery_quality_by_day(spark, sf001)
    con = duck(sf001)
    want = con.execute(DELIVERY_QUALITY_BY_DAY_SQL).fetchall()
    got = [tuple(r) for r in df.collect()]
    assert got == [tuple(r) for r in want]
    assert sum(r[2] for r in got) > 0 and sum(r[3] for r in got) > 0 and sum(r[4] for r in got) > 0


def test_posting_delay_by_country(spark, sf001):
    rows = {r.Country: r for r in q.posting_delay_by_country(spark, sf001).collect()}
    valid = duck(sf001).execute(sql.VALID_POSTINGS_SQL).df()
    valid["delay"] = [(b - d).days for b, d in zip(valid["batch_day"], valid["Job_Posting_Date"])]
    assert rows.keys() == set(valid["Country"])
    for country, group in valid.groupby("Country"):
        delays = sorted(group["delay"])
        n = len(delays)
        r = rows[country]
        assert (r.n_valid, r.n_late, r.n_before_posting) == (n, sum(d > 7 for d in delays), sum(d < 0 for d in delays))
        assert r.median_delay_days in delays and r.p95_delay_days in delays
        assert delays.index(r.median_delay_days) <= -(-n // 2) <= len(delays) - delays[::-1].index(r.median_delay_days)


@pytest.mark.parametrize("name", ["title_share_by_country", "supply_demand_latest_quarter"])
def test_insights_match_sql(spark, sf001, name):
    from labormart.plans import insights

    df = getattr(q, name)(spark, sf001)
    con = duck(sf001)
    want = con.execute(getattr(insights, name.upper() + "_SQL")).fetchall()
    cols = [d[0] for d in con.description]
    assert df.columns == cols
    assert_same_bag([tuple(r) for r in df.collect()], want, cols)
    assert len(want) > 0
