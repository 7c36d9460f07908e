"""Postings for open publication: no personal data, but each recruiter's postings can still be linked."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labormart.functions.expressions import is_non_blank, string_member
from labormart.sources.folders import exists

# What is published of the employer's profile; its other members are personal or internal.
PROFILE_MEMBERS = ("Sector", "Industry", "City", "State", "Zip", "Website", "Ticker")
REMOVED = "[removed]"


def token_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The secret behind recruiter tokens: a table of one row in ``folder``, made at random on first use.

    Keep the folder private. Tokens stay the same as long as it does; with a new one,
    older tokens can no longer be linked to new ones.
    """
    if not exists(spark, folder):
        row = (bytearray(secrets.token_bytes(64)), bytearray(secrets.token_bytes(64)))
        spark.createDataFrame([row], "inner_key binary, outer_key binary").coalesce(1).write.parquet(folder)
    return spark.read.parquet(folder)


def keyed_token(keys: DataFrame, *columns: str) -> Column:
    """A token for the values of ``columns``, which only the holder of ``keys`` can derive or test.

    It is a nested keyed SHA-256. The keys are read while the query runs, so that neither its
    plan nor Spark's event log shows them. JSON text keeps apart NULL, empty and joined values.
    """
    inner, outer = (keys.select(name).scalar() for name in ("inner_key", "outer_key"))
    values = F.to_json(F.struct(*columns)).cast("binary")
    digest = F.unhex(F.sha2(F.concat(inner, values), 256))
    return F.when(F.coalesce(*columns).isNotNull(), F.sha2(F.concat(outer, digest), 256))


def without(text: str, *names: Column) -> Column:
    """``text`` with every exact occurrence of each name, in order, replaced; blank names replace nothing."""
    cleaned = F.col(text)
    for name in names:
        cleaned = F.when(is_non_blank(name), F.replace(cleaned, name, F.lit(REMOVED))).otherwise(cleaned)
    return cleaned


def open_postings(postings: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per posting, with a token for its recruiter and without contacts, also inside its texts.

    The profile gives way to its harmless members. Contact_Person, Contact and the profile's chief
    executive are removed from the description and the responsibilities.
    """
    parsed = postings.withColumn("_profile", F.try_parse_json("Company_Profile"))
    people = F.col("Contact_Person"), F.col("Contact"), F.col("_ceo")
    parsed = parsed.withColumn("_ceo", string_member("_profile", "CEO"))
    published = {
        "Contact_Person": [keyed_token(keys, "Contact_Person", "Contact").alias("recruiter_token")],
        "Contact": [],
        "Company_Profile": [string_member("_profile", name).alias(name) for name in PROFILE_MEMBERS],
        "Job_Description": [without("Job_Description", *people).alias("Job_Description")],
        "Responsibilities": [without("Responsibilities", *people).alias("Responsibilities")],
    }
    return parsed.select(*(column for name in postings.columns for column in published.get(name, [F.col(name)])))
