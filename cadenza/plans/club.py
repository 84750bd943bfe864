"""Members of the record club: how long they stay and how their taste widens."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.calendar import date_literal
from cadenza.session import ensure_checkpointing


def member_survival(purchases: DataFrame, as_of: str | dt.date = "2013-12-31", lapse: int = 180) -> DataFrame:
    """The share of members still buying after each number of days (Kaplan-Meier estimate).

    A member's days run from the first to the last purchase up to ``as_of``.
    Members who bought within the last ``lapse`` days may buy again: they
    count as at risk for as long as they are known to have stayed, and never
    as lapsed.  Columns: days, at_risk, lapsed, survival.
    """
    until = date_literal(as_of)
    member = purchases.where(F.col("PurchasedOn") <= until).groupBy("CustomerId").agg(
        F.datediff(F.max("PurchasedOn"), F.min("PurchasedOn")).alias("days"),
        (F.datediff(until, F.max("PurchasedOn")) > lapse).alias("gone"),
    )
    per_day = member.groupBy("days").agg(F.count("*").alias("members"), F.count_if("gone").alias("lapsed"))
    # From here on there is one row per number of days that the club has existed, however many members it has.
    longer = Window.orderBy(F.desc("days"))
    at_risk = per_day.select("days", F.sum("members").over(longer).alias("at_risk"), "lapsed").where("lapsed > 0")
    survival = F.product(1 - F.col("lapsed") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "lapsed", survival.alias("survival"))


def genre_adoption_sequences(purchases: DataFrame, track: DataFrame, min_support: str = "0.02", min_members: int = 5) -> DataFrame:
    """Orders in which members take up genres: genres, members, support.

    A member follows a sequence if each genre's first purchase came on a
    later day than the one before; others may come in between.  Every
    sequence of two or more genres that at least ``min_members`` members and
    the share ``min_support`` of all members follow is returned.

    Sequences grow by one genre at a time, and only those with enough
    followers grow on: a sequence can't have more than its beginning.  A
    member has one row per genre at most, so no join multiplies purchases.
    """
    spark = purchases.sparkSession
    ensure_checkpointing(spark)
    taken_up = (
        purchases.join(track.select("TrackKey", "GenreName").where("GenreName IS NOT NULL"), "TrackKey")
        .groupBy("CustomerId", F.col("GenreName").alias("genre"))
        .agg(F.min("PurchasedOn").alias("day"))
        .checkpoint(eager=True)
    )
    everyone = taken_up.select("CustomerId").distinct().count()
    share = Decimal(min_support) * everyone
    followers = max(min_members, int(share) + (share != int(share)))

    def frequent(held: DataFrame) -> DataFrame:
        return held.groupBy("genres").agg(F.count("*").alias("members")).where(F.col("members") >= followers)

    single = taken_up.groupBy("genre").agg(F.count("*").alias("members")).where(F.col("members") >= followers)
    taken_up = taken_up.join(single.select("genre"), "genre", "left_semi").checkpoint(eager=True)
    following = taken_up.select("CustomerId", F.array("genre").alias("genres"), "day")
    pairs, found = None, spark.createDataFrame([], "genres array<string>, members bigint")
    while True:
        later = taken_up.select("CustomerId", "genre", F.col("day").alias("next_day"))
        grown = following.join(later, "CustomerId").where("next_day > day")
        if pairs is not None:  # the last two genres form a sequence of their own
            grown = grown.join(pairs, (F.element_at("genres", -1) == pairs["first"]) & (grown["genre"] == pairs["second"]), "left_semi")
        grown = grown.select("CustomerId", F.concat("genres", F.array("genre")).alias("genres"), F.col("next_day").alias("day"))
        longer = frequent(grown).checkpoint(eager=True)
        if longer.isEmpty():
            break
        found = found.unionByName(longer)
        if pairs is None:
            pairs = longer.select(F.get("genres", F.lit(0)).alias("first"), F.get("genres", F.lit(1)).alias("second"))
        following = grown.join(longer.select("genres"), "genres", "left_semi").checkpoint(eager=True)
    return found.select("genres", "members", (F.col("members") / everyone).alias("support"))


MEMBER_SURVIVAL_SQL = """
WITH member AS (
    SELECT CustomerId, CAST(max(PurchasedOn) - min(PurchasedOn) AS INT) AS days, DATE '2013-12-31' - max(PurchasedOn) > 180 AS gone
    FROM club_purchases WHERE PurchasedOn <= DATE '2013-12-31' GROUP BY CustomerId),
steps AS (
    SELECT days, (SELECT count(*) FROM member o WHERE o.days >= m.days) AS at_risk, count(*) AS lapsed FROM member m WHERE gone GROUP BY days)
SELECT days, at_risk, lapsed, product(1 - lapsed / at_risk) OVER (ORDER BY days) AS survival
FROM steps
"""
