"""Operators on small hand-built tables with known answers.

All rows below are made up for the tests; they mix valid rows with every kind
of rejected value (NULL, blanks, impossible dates, wrong case).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from labormart.functions.expressions import (
    normalize_key,
    parse_lenient_date,
    round_half_up,
    smoothed_ratio,
    to_double_strict,
)
from labormart.operators import analytics, enrich, quality, serving, upsert
from labormart.plans import pipeline
from tests.compare import plan_text

POSTING_COLS = "Salary_Range string, Job_Posting_Date string, Country string, Work_Type string, Job_Title string"
STATS_COLS = "champ string, categorie string, sexe string, nb_demandeurs string, date_periode string, tranche_age string"

SMALL_POSTINGS = [
    ("$50K", "2023-01-05", "France", "Full-Time", "Analyst"),
    ("$50K", "2023-1-5", "France", "Full-Time", "Analyst"),
    ("$50K", "2023-01-05 10:00:00", "France", "Intern", "Analyst"),
    ("$50K", "2023-01-06", "France", "Contract", "Nurse"),
    ("$50K", "2023-01-06", " france ", "Full-Time", "Analyst"),
    ("$50K", "2023-01-06", "Peru", "Part-Time", "Nurse"),
    (None, "2023-01-06", "France", "Intern", "Nurse"),
    ("  ", "2023-01-06", "France", "Intern", "Nurse"),
    (None, "2023-01-06", "France", "Intern", None),
    ("$50K", "2023-02-30", "France", "Intern", "Nurse"),
    ("$50K", None, "France", "Intern", "Nurse"),
    ("$50K", "2023-01-06", "", "Intern", "Nurse"),
    ("$50K", "2023-01-06", "France", "full-time", "Nurse"),
    ("$50K", "2023-01-06", "France", None, "Nurse"),
    ("$50K", "2023-01-06", "France", "Intern", " "),
]

SMALL_STATS = [
    ("France", "A", "Total", "100", "2023-T1", "Total"),
    (" FRANCE", "A", "Total", "201", "2023-T2", "Total"),
    ("France", "A", "Total", "n/a", "2023-T3", "Total"),
    ("Atlantis", "A", "Total", "7", "2023-T1", "Total"),
    ("France", "B", "Total", "999", "2023-T1", "Total"),
    ("France", "A", "Femmes", "999", "2023-T1", "Total"),
    ("France", "A", "Total", " ", "2023-T4", "Total"),
]


@pytest.fixture()
def postings(spark):
    return spark.createDataFrame(SMALL_POSTINGS, POSTING_COLS)


@pytest.fixture()
def stats(spark):
    return spark.createDataFrame(SMALL_STATS, STATS_COLS)


def test_funnel_counts_never_rise(postings):
    rows = quality.validation_funnel(postings, quality.posting_rules(postings)).collect()
    assert [(r.step, r.rule, r.n_rows) for r in rows] == [
        (0, "input", 15),
        (1, "salary", 12),
        (2, "date", 10),
        (3, "country", 9),
        (4, "work_type", 7),
        (5, "title", 6),
    ]


def test_first_failed_rule_partitions_the_input(postings):
    valid, rejected = quality.split_by_rules(postings, quality.posting_rules(postings))
    assert valid.count() == 6 and rejected.count() == 9
    labels = sorted(r.failed_rule for r in rejected.collect())
    assert labels == sorted(["salary"] * 3 + ["date"] * 2 + ["country"] + ["work_type"] * 2 + ["title"])


def test_ranked_groups_with_fan_out(postings, stats):
    rows = {(r.Job_Title, r.Country, r.Work_Type): (r.nb_offres, r.avg_demandeurs, r.rank_in_country)
            for r in pipeline.ranked(postings, stats).collect()}
    assert rows == {
        ("Analyst", "France", "Full-Time"): (6, 150.5, 1),
        ("Analyst", "France", "Intern"): (3, 150.5, 2),
        ("Nurse", "France", "Contract"): (3, 150.5, 2),
        ("Analyst", " france ", "Full-Time"): (3, 150.5, 1),
        ("Nurse", "Peru", "Part-Time"): (1, None, 1),
    }


def test_shortcut_equals_direct_join(postings, stats):
    direct = pipeline.ranked_from_enriched(pipeline.enriched(postings, stats))
    shortcut = pipeline.ranked(postings, stats)
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, shortcut.collect()))
    assert pipeline.enriched(postings, stats).count() == 16
    via_rows = analytics.supply_demand_from_enriched(pipeline.enriched(postings, stats)).collect()
    via_counts = pipeline.supply_demand(postings, stats).collect()
    assert [tuple(r) for r in via_rows] == [tuple(r) for r in via_counts] == [("FRANCE", 10, 150.5, 0.066)]


def test_supply_demand_without_fan_out(postings, stats):
    rows = [tuple(r) for r in pipeline.supply_demand(postings, stats, fan_out=False).collect()]
    assert rows == [("FRANCE", 5, 150.5, 0.033)]


def test_top_jobs_thresholds(postings, stats):
    ranked = pipeline.ranked(postings, stats)
    assert analytics.mart_top_jobs(ranked).count() == 0
    kept = analytics.mart_top_jobs(ranked, min_count=3, max_rank=2).collect()
    assert len(kept) == 4


def test_contract_profile_and_shares(postings, stats):
    profile = pipeline.contract_profile(pipeline.ranked(postings, stats))
    assert [tuple(r) for r in profile.collect()] == [
        ("Full-Time", 2, 4.5, 1.0),
        ("Contract", 1, 3.0, 2.0),
        ("Intern", 1, 3.0, 2.0),
        ("Part-Time", 1, 1.0, 1.0),
    ]
    shares = [r.share_pct for r in pipeline.contract_mix_report(profile).collect()]
    assert shares == [40.0, 20.0, 20.0, 20.0]


def test_stats_by_key_counts_unconvertible_values(stats):
    rows = {r.join_key: (r.k, r.k_num, r.mean_demandeurs) for r in enrich.stats_by_key(pipeline.valid_stats(stats)).collect()}
    assert rows == {"FRANCE": (3, 2, 150.5), "ATLANTIS": (1, 1, 7.0)}


def test_non_blank_keeps_tabs(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("\t",)], "v string")
    assert [r.v for r in df.where(quality.is_non_blank("v")).collect()] == ["\t"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2023-1-5", dt.date(2023, 1, 5)),
        (" 2023-01-05", dt.date(2023, 1, 5)),
        ("2023-01-05junk", dt.date(2023, 1, 5)),
        ("2023-01-05 10:00:00", dt.date(2023, 1, 5)),
        ("2023-02-30", None),
        ("2023-13-01", None),
        ("05/01/2023", None),
        ("2023-01", None),
        ("20230105", None),
        ("2023-01-051", None),
        ("", None),
        ("n/a", None),
    ],
)
def test_lenient_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_lenient_date("t")).first()[0] == expected


def test_strict_double(spark):
    df = spark.createDataFrame([(" 12 ",), ("1e3",), ("1 234",), ("1,5",), ("n/a",), ("NaN",), ("2998810.0",), ("-.5",)], "t string")
    assert [r[0] for r in df.select(to_double_strict("t")).collect()] == [12.0, 1000.0, None, None, None, None, 2998810.0, -0.5]


def test_key_normalisation(spark):
    df = spark.createDataFrame([(" france ",), ("FRANCE",), ("Réunion",), ("\tFrance",), ("  ",)], "t string")
    assert [r[0] for r in df.select(normalize_key("t")).collect()] == ["FRANCE", "FRANCE", "RÉUNION", "\tFRANCE", ""]


def test_rounding_and_ratio(spark):
    df = spark.createDataFrame([(41 / 40, 0.125, -0.125)], "a double, b double, c double")
    assert tuple(df.select(round_half_up("a", 2), round_half_up("b", 2), round_half_up("c", 2)).first()) == (1.03, 0.13, -0.13)
    r = spark.createDataFrame([(5, 0.0), (5, -1.0)], "n long, m double").select(smoothed_ratio("n", "m")).collect()
    assert [x[0] for x in r] == [5.0, None]


def test_rank_ties_leave_gaps(spark):
    df = spark.createDataFrame([("X", c) for c in (9, 7, 7, 3)], "Country string, nb_offres long")
    ranks = [r.rank_in_country for r in analytics.rank_in_group(df, ["Country"], "nb_offres", "rank_in_country").orderBy(F.desc("nb_offres")).collect()]
    assert ranks == [1, 2, 2, 4]


def test_pages_cover_the_table(spark):
    df = spark.range(45).withColumnRenamed("id", "k")
    sizes = [serving.page_of(df, ["k"], p, 20).count() for p in (1, 2, 3, 4)]
    assert sizes == [20, 20, 5, 0]
    first = serving.page_of(df, ["k"], 1, 20).first()
    assert (first.total, first.total_pages) == (45, 3)
    pages = serving.all_pages(df, ["k"], 20).collect()
    assert [(r.page, r.position) for r in pages][19:21] == [(1, 20), (2, 1)]
    assert serving.page_of(df.limit(0), ["k"], 1, 20).count() == 0
    totals = serving.page_totals(spark.createDataFrame([], "country string"), "country", 20)
    assert totals.count() == 0


@pytest.mark.parametrize("page,size", [(0, 20), (1, 0), (1, 101)])
def test_bad_page_arguments(spark, page, size):
    with pytest.raises(ValueError):
        serving.page_of(spark.range(3), ["id"], page, size)


def test_optional_filters(spark):
    df = spark.createDataFrame([("France",), ("FRANCE",), ("france",), ("Réunion",), (" France",)], "country string")
    assert serving.filter_optional(df, "country", None).count() == 5
    assert serving.filter_optional(df, "country", "").count() == 5
    assert serving.filter_optional(df, "country", "France").count() == 1
    assert serving.filter_loose(df, "country", "france").count() == 3
    assert serving.filter_loose(df, "country", "reunion").count() == 1


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "job_title string, total_offres long")
    assert [r.job_title for r in analytics.global_top_k(df, "total_offres", 2, ["job_title"]).collect()] == ["c", "a"]


def test_latest_per_key_is_order_free_and_idempotent(spark):
    rows = [(1, "a", dt.date(2024, 1, 1)), (1, "b", dt.date(2024, 1, 2)), (1, "b", dt.date(2024, 1, 2)),
            (2, "c", dt.date(2024, 1, 1)), (None, "d", dt.date(2024, 1, 3))]
    df = spark.createDataFrame(rows, "Job_Id long, v string, batch_day date")
    keyed, no_key = upsert.split_null_keys(df, "Job_Id")
    assert no_key.count() == 1
    once = sorted(map(tuple, upsert.latest_per_key(keyed, "Job_Id", "batch_day").collect()))
    day1 = keyed.where(F.col("batch_day") == dt.date(2024, 1, 1))
    day2 = keyed.where(F.col("batch_day") == dt.date(2024, 1, 2))
    folded = upsert.merge_latest(upsert.merge_latest(day2, day1, "Job_Id", "batch_day"), day2, "Job_Id", "batch_day")
    assert sorted(map(tuple, folded.collect())) == once == [(1, "b", dt.date(2024, 1, 2)), (2, "c", dt.date(2024, 1, 1))]


def test_results_do_not_depend_on_partitioning(postings, stats):
    base = sorted(map(tuple, pipeline.ranked(postings, stats).collect()))
    spread = sorted(map(tuple, pipeline.ranked(postings.repartition(7), stats.repartition(3)).collect()))
    assert base == spread


def test_a_hot_country_joins_alike_without_broadcasts(spark, postings, stats, request):
    """One country holds most rows, others have no statistics; the join then shuffles and splits the hot key."""
    hot = postings.unionByName(postings.where("Country = 'France'").crossJoin(spark.range(300)).drop("id"))
    broadcast = sorted(map(str, pipeline.enriched(hot, stats).collect()))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
        request.addfinalizer(lambda key=key: spark.conf.unset(key))
    joined = pipeline.enriched(hot, stats)
    assert sorted(map(str, joined.collect())) == broadcast and len(broadcast) > 300
    assert "SortMergeJoin" in plan_text(joined).split("== Initial Plan ==")[0]
