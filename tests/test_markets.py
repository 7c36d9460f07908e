"""Market views, the trend of job seekers and open data: against their SQL, and against hand-made rows for the odd cases."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import numpy as np
import pandas as pd
import pytest

from labormart.plans import jobseekers, markets, publication
from labormart.plans import queries as q
from tests.compare import assert_same_bag, duck

CASES = {
    "employer_concentration": markets.EMPLOYER_CONCENTRATION_SQL,
    "recruiting_map_tiles": markets.RECRUITING_MAP_TILES_SQL,
    "related_titles_by_skills": markets.RELATED_TITLES_BY_SKILLS_SQL,
    "jobseeker_trend_by_region": jobseekers.JOBSEEKER_TREND_BY_REGION_SQL,
}


@pytest.mark.parametrize("name", CASES)
def test_views_match_their_sql(spark, sf001, name):
    df = getattr(q, name)(spark, sf001)
    con = duck(sf001)
    want = con.execute(CASES[name]).fetchall()
    cols = [d[0] for d in con.description]
    assert df.columns == cols and len(want) > 0
    assert_same_bag([tuple(r) for r in df.collect()], want, cols)


def test_shares_of_employers(make_postings):
    # Made-up employers: a copy, a later delivery, two spellings, a tie, and rows without id or name.
    rows = [(1, "b"), (1, "b"), (2, " B "), (3, "a"), (4, "A"), (5, "c"), (None, "a"), (6, " "), (7, None)]
    found = markets.employer_concentration(make_postings("Job_Id Company", rows)).collect()
    assert [tuple(r) for r in found] == [("PERU", "COOK", "2024-T1", 5, 3, pytest.approx(10000 * 9 / 25), "A", pytest.approx(40.0))]
    alone = markets.employer_concentration(make_postings("Job_Id Company", [(1, "x"), (2, "x"), (3, "x")])).first()
    assert (alone.hhi, alone.top_share_pct) == (10000.0, 100.0)


def test_a_posting_counts_once_in_a_tile_of_any_zoom(make_postings):
    far, near = (40.0, 100.0), (40.0, 100.5)
    rows = [(1, *far, "Cook"), (1, *near, "Cook"), (1, -40.0, -100.0, "cook "), (2, 40.0, 460.0 - 360, "Baker"), (2, *far, "Baker")]
    rows += [(3, 86.0, 0.0, "Cook"), (4, float("nan"), 0.0, "Cook"), (5, 0.0, None, "Cook"), (None, *far, "Cook"), (6, 0.0, 361.0, "Cook")]
    found = markets.recruiting_map_tiles(make_postings("Job_Id latitude longitude Job_Title", rows)).collect()
    tiles = {(r.zoom, r.x, r.y): (r.nb_offres, r.top_title, r.nb_top_title) for r in found}
    assert tiles[0, 0, 0] == (2, "BAKER", 1)
    assert {k: v for k, v in tiles.items() if k[0] == 1} == {(1, 1, 0): (2, "BAKER", 1), (1, 0, 1): (1, "COOK", 1)}
    assert sum(n for (zoom, _, _), (n, _, _) in tiles.items() if zoom == 10) == 4


def test_both_sides_of_the_date_line_are_one_place(make_postings):
    rows = [(1, 10.0, 181.0), (2, 10.0, -179.0), (3, 10.0, -181.0), (4, 10.0, 179.0), (5, -85.0, 360.0), (6, 85.0, -360.0)]
    found = markets.recruiting_map_tiles(make_postings("Job_Id latitude longitude", rows)).where("zoom = 10").collect()
    assert sorted((r.x, r.y, r.nb_offres) for r in found) == [(2, 483, 2), (512, 1, 1), (512, 1022, 1), (1021, 483, 2)]


def test_titles_compared_in_blocks(make_postings, monkeypatch):
    """Many small blocks give what one gives, and titles without telling skills have no relatives."""
    rng = np.random.default_rng(5)
    words = [f"skill{i}" for i in range(30)]
    rows = [(f"Title {i % 23:02}", " ".join(rng.choice(words, 4)) + " everywhere") for i in range(150)]
    rows += [("Twin", "rare everywhere"), ("twin b", "rare everywhere"), ("Plain", "everywhere")]
    postings = make_postings("Job_Title skills", rows)
    whole = {tuple(r) for r in markets.related_titles_by_skills(postings, 3).collect()}
    monkeypatch.setattr(markets, "TITLES_IN_BLOCK", 4)
    monkeypatch.setattr(markets, "SKILLS_AT_ONCE", 7)
    assert {tuple(r) for r in markets.related_titles_by_skills(postings, 3).collect()} == whole
    assert {r for r in whole if r[0].startswith("TWIN")} == {("TWIN", "TWIN B", 1, 1.0, 1), ("TWIN B", "TWIN", 1, 1.0, 1)}
    assert "PLAIN" not in {r[0] for r in whole} | {r[1] for r in whole}
    assert markets.related_titles_by_skills(make_postings("skills", []), 3).count() == 0


def test_ties_between_similar_titles_go_by_name():
    same = pd.DataFrame({"title": ["b", "a", "c", "d"], "skill": ["x"] * 4, "weight": [1.0] * 4})
    found = pd.concat(markets._most_similar(same, same, 2))
    assert list(zip(found.job_title, found.related_title)) == [("a", "b"), ("a", "c"), ("b", "a"), ("b", "c"), ("c", "a"), ("c", "b"), ("d", "a"), ("d", "b")]


def test_revisions_and_gaps_of_job_seeker_figures(spark):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    # Made-up figures: revisions, a repeated row, a gap, a zero, and rows that don't count.
    figures = [("2023-T1", "100", None), ("2023-T2", "7", old), ("2023-T2", "110", new), ("2023-T2", "130", new), ("2023-T2", "130", new), ("2023-T2", "n/a", new)]
    figures += [("2023-T4", "0", old), ("2024-T1", "50", old), ("2024-T5", "9", old), ("2024-T2 ", "9", old)]
    rows = [(" peru", "A", "Total", "Total", period, n, "CVS-CJO", day) for period, n, day in figures]
    rows += [("PERU", "A", "Total", "Total", "2024-T2", "5", "brut", new), ("PERU", "B", "Total", "Total", "2024-T2", "5", "CVS-CJO", new)]
    schema = "champ string, categorie string, sexe string, tranche_age string, date_periode string, nb_demandeurs string, correction string, date_maj timestamp"
    found = jobseekers.jobseeker_trend_by_region(spark.createDataFrame(rows, schema)).orderBy("date_periode").collect()
    assert [tuple(r)[2:] for r in found] == [
        ("2023-T1", 100.0, None, None),
        ("2023-T2", 120.0, 20.0, None),
        ("2023-T3", None, None, None),
        ("2023-T4", 0.0, None, None),
        ("2024-T1", 50.0, None, -50.0),
    ]
    assert {(r.region, r.tranche_age) for r in found} == {("PERU", "Total")}


def test_open_postings_hold_no_contacts(spark, make_postings):
    # Made-up people and numbers.
    profile = json.dumps({"Sector": " Food ", "City": 5, "Zip": "", "CEO": "Cy Boss"})
    text = "Ask Ann Lee (555-1) or Cy Boss. ann lee. Ann Lee!"
    rows = [
        ("Ann Lee", "555-1", profile, text, text),
        ("Ann Lee", "555-1", "{broken", text, None),
        ("Ann Lee", None, None, text, " "),
        (None, "Ann Lee", None, text, text),
        ("", None, None, text, text),
        (" ", "", None, text, text),
        (None, None, None, text, text),
    ]
    postings = make_postings("Contact_Person Contact Company_Profile Job_Description Responsibilities", rows).coalesce(1)
    folder = tempfile.mkdtemp(prefix="run-") + "/keys"
    keys = publication.token_keys(spark, folder)
    df = publication.open_postings(postings, keys)
    assert not {"Contact_Person", "Contact", "Company_Profile"} & set(df.columns)
    found = df.collect()
    assert found[0].Job_Description == found[0].Responsibilities == "Ask [removed] ([removed]) or [removed]. ann lee. [removed]!"
    assert found[1].Job_Description == "Ask [removed] ([removed]) or Cy Boss. ann lee. [removed]!" and found[1].Responsibilities is None
    assert found[4].Job_Description == found[5].Job_Description == found[6].Job_Description == text
    assert (found[0].Sector, found[0].City, found[0].Zip, found[0].State, found[1].Sector) == (" Food ", None, "", None, None)
    tokens = [r.recruiter_token for r in found]
    assert tokens[0] == tokens[1] and len(set(tokens[1:])) == 6 and tokens[6] is None

    again = publication.open_postings(postings, publication.token_keys(spark, folder)).collect()
    assert [r.recruiter_token for r in again] == tokens
    other = publication.open_postings(postings, publication.token_keys(spark, folder + "-2")).collect()
    assert not {r.recruiter_token for r in other[:6]} & set(tokens)
    secret = keys.first()
    plan = df._jdf.queryExecution().toString()
    assert bytes(secret.inner_key).hex().upper() not in plan.upper() and "Ann Lee" not in tokens


def test_published_postings_keep_every_current_posting(spark, sf0001):
    published, current = q.open_data_postings(spark, sf0001), q.current_postings_upsert(spark, sf0001)
    assert published.count() == current.count() > 0
    assert published.select("Job_Id").distinct().count() == published.count()
    pairs = current.select("Job_Id", "Contact_Person", "Contact").join(published.select("Job_Id", "recruiter_token"), "Job_Id")
    distinct = pairs.select("Contact_Person", "Contact", "recruiter_token").distinct().count()
    assert distinct == pairs.select("Contact_Person", "Contact").distinct().count() == pairs.select("recruiter_token").distinct().count()


def test_silver_and_marts_are_stored(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    for job, table in (
        (q.silver_enriched, "offres_jointes/year=2024/month=07/day=01"),
        (q.silver_ranked, "offres_agregees/year=2024/month=07/day=01"),
        (q.mart_top_jobs, "datamart_top_metiers"),
        (q.mart_supply_demand, "datamart_chomage_vs_offres"),
        (q.mart_contract_profile, "datamart_profils_demandes"),
    ):
        df = job(spark, sf0001, root)
        stored = spark.read.parquet(f"{root}/{table}")
        assert stored.columns == df.columns and stored.exceptAll(df).count() == 0 == df.exceptAll(stored).count(), table
