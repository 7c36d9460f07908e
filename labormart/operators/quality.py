"""Data-quality rules: named predicates, validation, funnels and quarantine labels.

A rule is a name and a boolean ``Column``. Rules are kept as expressions so a
whole rule set becomes a single ``Filter`` (or a single ``Aggregate`` for the
audit counts) over one scan; nothing here triggers a Spark action.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labormart.functions.expressions import is_non_blank, parse_lenient_date_typed

# Contract types a posting may carry, compared exactly (case-sensitive, untrimmed).
VALID_WORK_TYPES = ("Full-Time", "Part-Time", "Contract", "Temporary", "Intern")

# The slice of the job-seeker statistics the marts use: category A, both sexes.
STATS_CATEGORY = "A"
STATS_SEX = "Total"


@dataclass(frozen=True)
class Rule:
    """A named validation rule. ``passes`` is NULL-safe: NULL counts as a failure."""

    name: str
    predicate: Column

    @property
    def passes(self) -> Column:
        return F.coalesce(self.predicate, F.lit(False))


def all_pass(rules: Sequence[Rule]) -> Column:
    cond = F.lit(True)
    for rule in rules:
        cond = cond & rule.passes
    return cond


def all_hold(rules: Sequence[Rule]) -> Column:
    """Conjunction of the raw predicates, for ``where``: a NULL result drops the row.

    Unlike :func:`all_pass` it leaves the predicates bare, so Catalyst can infer
    ``IsNotNull`` and push it, and ``IN`` lists, into the Parquet scan.
    """
    cond = None
    for rule in rules:
        cond = rule.predicate if cond is None else cond & rule.predicate
    return cond if cond is not None else F.lit(True)


def posting_rules(df: DataFrame, work_types: Sequence[str] = VALID_WORK_TYPES) -> list[Rule]:
    """The five ordered posting rules: salary, date, country, work type, title."""
    date_type = df.schema["Job_Posting_Date"].dataType.simpleString()
    parsed = parse_lenient_date_typed("Job_Posting_Date", date_type)
    return [
        Rule("salary", is_non_blank("Salary_Range")),
        Rule("date", parsed.isNotNull()),
        Rule("country", is_non_blank("Country")),
        Rule("work_type", F.col("Work_Type").isin(list(work_types))),
        Rule("title", is_non_blank("Job_Title")),
    ]


def stats_rules(category: str = STATS_CATEGORY, sex: str = STATS_SEX) -> list[Rule]:
    """The three ordered statistics rules: a value present, category A, both sexes."""
    return [
        Rule("nb_demandeurs", is_non_blank("nb_demandeurs")),
        Rule("categorie", F.col("categorie") == F.lit(category)),
        Rule("sexe", F.col("sexe") == F.lit(sex)),
    ]


def filter_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep rows passing every rule, as one predicate Catalyst can push down."""
    return df.where(all_hold(rules))


def validate_postings(df: DataFrame) -> DataFrame:
    """Valid postings with ``Job_Posting_Date`` replaced by the parsed date."""
    date_type = df.schema["Job_Posting_Date"].dataType.simpleString()
    return filter_rules(df, posting_rules(df)).withColumn(
        "Job_Posting_Date", parse_lenient_date_typed("Job_Posting_Date", date_type)
    )


def validate_stats(df: DataFrame) -> DataFrame:
    """Statistics rows for category A and both sexes that carry a value."""
    return filter_rules(df, stats_rules())


def funnel_aggregates(rules: Sequence[Rule], input_label: str = "input") -> list[tuple[str, Column]]:
    """``(label, aggregate)`` per funnel step: all rows, then rows passing rules 1..i.

    Usable in ``agg`` or in ``DataFrame.observe`` during a write.
    """
    steps = [(input_label, F.count(F.lit(1)).alias("s0"))]
    cumulative = F.lit(True)
    for i, rule in enumerate(rules, start=1):
        cumulative = cumulative & rule.passes
        steps.append((rule.name, F.count_if(cumulative).alias(f"s{i}")))
    return steps


def validation_funnel(df: DataFrame, rules: Sequence[Rule], input_label: str = "input") -> DataFrame:
    """Rows surviving each rule applied in order, computed in a single pass.

    Returns ``(step int, rule string, n_rows bigint)``: step 0 is the input,
    step i counts rows passing rules 1..i. One aggregate over one scan replaces
    the separate count action per rule.
    """
    steps = funnel_aggregates(rules, input_label)
    counts = df.agg(*[agg for _, agg in steps])
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("step"), F.lit(label).alias("rule"), F.col(f"s{i}").alias("n_rows"))
                for i, (label, _) in enumerate(steps)
            ]
        )
    )
    return counts.select(stacked.alias("r")).select("r.step", "r.rule", "r.n_rows")


def rule_failure_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """For each rule on its own, the number of rows failing it: ``(rule, n_failed)``."""
    counts = df.agg(*[F.count_if(~rule.passes).alias(f"f{i}") for i, rule in enumerate(rules)])
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(rule.name).alias("rule"), F.col(f"f{i}").alias("n_failed"))
                for i, rule in enumerate(rules)
            ]
        )
    )
    return counts.select(stacked.alias("r")).select("r.rule", "r.n_failed")


def first_failed_rule(rules: Sequence[Rule]) -> Column:
    """Name of the first rule a row fails, NULL when it passes them all."""
    expr = None
    for rule in rules:
        expr = F.when(~rule.passes, F.lit(rule.name)) if expr is None else expr.when(~rule.passes, F.lit(rule.name))
    return expr


def split_by_rules(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``failed_rule``); together they equal the input."""
    labelled = df.withColumn("failed_rule", first_failed_rule(rules))
    valid = labelled.where(F.col("failed_rule").isNull()).drop("failed_rule")
    rejected = labelled.where(F.col("failed_rule").isNotNull())
    return valid, rejected


def stage_row_counts(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Row count per named stage as ``(stage, n_rows)``.

    Each stage is counted by its own aggregate; the results are unioned so the
    counts come back in one small DataFrame instead of one action each.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("stage"), "n_rows") for name, df in stages]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
