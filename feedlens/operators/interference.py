"""Whether the difference between two arms depends on whom their users write with.

If users of different arms write to each other, the change made for one arm can
reach the other, and the measured difference is too small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import during
from feedlens.operators.experiment import user_experiment_metrics
from feedlens.operators.hypothesis import welch_ttest

EXPOSURES = ["no contacts", "none", "under half", "half or more"]


def arms_of_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """(user_id, arm) of all users whose own rows are all of one arm."""
    rows = feed.select("user_id", "exp_group").union(messages.select("user_id", "exp_group"))
    return rows.groupBy("user_id").agg(F.min("exp_group").alias("arm"), F.max("exp_group").alias("other")).where(
        "arm = other").select("user_id", "arm")


def contacts_by_arm(messages: DataFrame, arms: DataFrame) -> DataFrame:
    """(user_id, contact_arm, contacts): the different users that each user writes with, by arm.

    Two users count once however often they write, so the rows of a receiver
    that everybody writes to are at most one a user; adaptive execution splits
    what is left of them.
    """
    pair = F.array_sort(F.array("user_id", "receiver_id"))
    pairs = messages.where("user_id != receiver_id").select(pair.alias("pair")).distinct()
    both = pairs.select(F.explode(F.array(F.struct(F.get("pair", F.lit(0)).alias("user_id"), F.get("pair", F.lit(1)).alias("contact")),
                                          F.struct(F.get("pair", F.lit(1)).alias("user_id"), F.get("pair", F.lit(0)).alias("contact")))))
    return (both.select("col.*").join(arms.toDF("contact", "contact_arm"), "contact")
            .groupBy("user_id", "contact_arm").agg(F.count("*").alias("contacts")))


def arm_interference(feed: DataFrame, messages: DataFrame, first_day, last_day, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Welch tests of per-user CTR by the share of a user's contacts who are in the pair's other arm.

    One row for each pair and exposure, also without users.
    """
    feed, messages = during(feed, first_day, last_day), during(messages, first_day, last_day)
    arms = arms_of_users(feed, messages)
    contacts = contacts_by_arm(messages, arms).groupBy("user_id").agg(
        F.sum("contacts").alias("all"), F.map_from_entries(F.collect_list(F.struct("contact_arm", "contacts"))).alias("by_arm"))
    users = (user_experiment_metrics(feed, first_day, last_day).join(arms.select("user_id"), "user_id")
             .join(contacts, "user_id", "left"))
    other = F.when(F.col("exp_group") == F.col("pair.a"), F.col("pair.b")).when(
        F.col("exp_group") == F.col("pair.b"), F.col("pair.a"))
    share = F.coalesce(F.element_at("by_arm", F.col("other")), F.lit(0)) / F.col("all")
    exposure = (F.when(F.col("all").isNull(), EXPOSURES[0]).when(share == 0, EXPOSURES[1])
                .when(share < 0.5, EXPOSURES[2]).otherwise(EXPOSURES[3]))
    asked = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs])
    exposed = (users.withColumn("pair", F.explode(asked)).withColumn("other", other).where("other IS NOT NULL")
               .select("pair", "exp_group", "ctr", exposure.alias("exposure")))
    tests = welch_ttest(exposed, "ctr", "exp_group", pairs, ["pair", "exposure"]).where("arm_a = pair.a AND arm_b = pair.b")
    every = feed.sparkSession.createDataFrame([(a, b, e) for a, b in pairs for e in EXPOSURES], "arm_a int, arm_b int, exposure string")
    return every.join(tests.drop("pair"), ["arm_a", "arm_b", "exposure"], "left").fillna(0, ["n_a", "n_b"])
