"""Views of demand: against their SQL on the tables, and against hand-made rows for the odd cases."""

from __future__ import annotations

import datetime as dt

import pytest

from labormart.plans import demand
from labormart.plans import queries as q
from tests.compare import assert_same_bag, duck

CASES = {
    "skill_demand_by_title": demand.SKILL_DEMAND_BY_TITLE_SQL,
    "title_demand_trend": demand.TITLE_DEMAND_TREND_SQL,
    "salary_band_by_title": demand.SALARY_BAND_BY_TITLE_SQL,
    "top_sectors_by_country": demand.TOP_SECTORS_BY_COUNTRY_SQL,
    "stats_period_matched_enrichment": demand.STATS_PERIOD_MATCHED_SQL,
}


@pytest.mark.parametrize("name", CASES)
def test_views_match_their_sql(spark, sf001, name):
    df = getattr(q, name)(spark, sf001)
    con = duck(sf001)
    want = con.execute(CASES[name]).fetchall()
    cols = [d[0] for d in con.description]
    assert df.columns == cols and len(want) > 0
    assert_same_bag([tuple(r) for r in df.collect()], want, cols)


def test_a_repeated_skill_counts_once_in_a_posting(make_postings):
    rows = [("Cook", "salt fire salt"), ("Cook", "\tfire \r\n Fire "), ("Cook", None), ("Cook", " \n"), ("Clerk", "fire")]
    found = {(r.job_title, r.skill): (r.nb_offres, r.share_pct, r.lift) for r in demand.skill_demand_by_title(make_postings("Job_Title skills", rows)).collect()}
    assert found == {
        ("Cook", "salt"): (1, 25.0, pytest.approx(25 / 20)),
        ("Cook", "fire"): (2, 50.0, pytest.approx(50 / 60)),
        ("Cook", "Fire"): (1, 25.0, pytest.approx(25 / 20)),
        ("Clerk", "fire"): (1, 100.0, pytest.approx(100 / 60)),
    }
    assert demand.skill_demand_by_title(make_postings("skills", [])).count() == 0


def test_titles_that_drop_out_and_months_without_postings(make_postings):
    rows = [("Cook", "2023-12-31"), ("Clerk", "2023-12-01"), ("Cook", "2024-01-31"), ("Cook", "2024-03-01"), ("Clerk", "2024-03-09")]
    found = demand.title_demand_trend(make_postings("Job_Title Job_Posting_Date", rows)).collect()
    december, january, march = dt.date(2023, 12, 1), dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert {tuple(r) for r in found} == {
        ("Cook", december, 1, 50.0, None, None),
        ("Clerk", december, 1, 50.0, None, None),
        ("Cook", january, 1, 100.0, 50.0, 2.0),
        ("Clerk", january, 0, 0.0, 50.0, 0.0),
        ("Cook", march, 1, 50.0, None, None),
        ("Clerk", march, 1, 50.0, None, None),
    }


def test_medians_of_salary_bounds(make_postings):
    texts = ["$10K-$20K", " $20K-$40K ", "$30K-$50K", "$40K-$80K", "Competitive", "$10K-$20K\n", "$1K-$2K per year", "\t$1K-$2K", "$-1K-$2K"]
    found = demand.salary_band_by_title(make_postings("Salary_Range Country", [(t, "Peru") for t in texts] + [("$5K-$6K", "peru")])).collect()
    assert {tuple(r) for r in found} == {("Cook", "Peru", 4, 25_000.0, 45_000.0), ("Cook", "peru", 1, 5000.0, 6000.0)}


def test_profiles_without_a_usable_sector(make_postings):
    good = '{"Sector": " Energy", "City": "Lima"}'
    odd = [None, "", "Energy", '{"Sector": 5}', '{"Sector": null}', '{"Sector": {"Sector": "x"}}', '{"Sector": "  "}', '{"Sector": "Energy"', '["Sector"]', '{"sector": "x"}']
    rows = [(good, "Peru"), (good, " PERU "), ('{"Sector": "Food"}', "peru"), ('{"Sector": "Law"}', "peru"), *((text, "Peru") for text in odd)]
    found = demand.top_sectors_by_country(make_postings("Company_Profile Country", rows)).collect()
    assert {(r.country, r.sector, r.nb_offres, r.rank_in_country) for r in found} == {("PERU", " Energy", 2, 1), ("PERU", "Food", 1, 2), ("PERU", "Law", 1, 2), ("PERU", None, 10, None)}
    assert sum(r.share_pct for r in found) == pytest.approx(100)


def test_statistics_of_the_postings_own_quarter(spark, make_postings):
    stats = [
        (" peru", "A", "Total", "Total", "2024-T1", "100"),
        ("PERU", "A", "Total", "Total", "2024-T1", "200"),
        ("PERU", "A", "Total", "Total", "2024-T1", "n/a"),
        ("PERU", "A", "Total", "Total", "2024-T2", "n/a"),
        ("PERU", "A", "Total", "25 à 49 ans", "2024-T3", "7"),
        ("PERU", "B", "Total", "Total", "2024-T3", "7"),
        ("PERU", "A", "Total", "Total", "2024-T4", " "),
    ]
    stats = spark.createDataFrame(stats, "champ string, categorie string, sexe string, tranche_age string, date_periode string, nb_demandeurs string")
    days = ["2024-01-01", "2024-03-31", "2024-04-01", "2024-09-30", "2024-12-31"]
    rows = make_postings("Job_Posting_Date Country", [*((day, "Peru") for day in days), (days[0], "Peru"), (days[0], "Chile")])
    found = demand.stats_period_matched(rows, stats).select("join_country", "Job_Posting_Date", "nb_demandeurs", "date_periode", "tranche_age").collect()
    first = ("PERU", dt.date(2024, 1, 1), 150.0, "2024-T1", "Total")
    assert sorted(map(tuple, found), key=str) == sorted(
        [
            first,
            first,
            ("PERU", dt.date(2024, 3, 31), 150.0, "2024-T1", "Total"),
            ("PERU", dt.date(2024, 4, 1), None, "2024-T2", "Total"),
            ("PERU", dt.date(2024, 9, 30), None, None, None),
            ("PERU", dt.date(2024, 12, 31), None, None, None),
            ("CHILE", dt.date(2024, 1, 1), None, None, None),
        ],
        key=str,
    )
