"""Customers with several loans in arrears at the same time.

A sweep over time: every start and end of a spell changes the number of the customer's loans
in arrears. Running totals give that number at each instant, and stretches of two or more
are numbered in time order. Each spell then covers a range of stretch numbers, and a second
sweep over these numbers counts the loans of each stretch. Spells are never paired, so a
customer with very many of them costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.operators.ordering import with_previous, with_running


def concurrent_arrears(episodes: DataFrame, customers: DataFrame) -> DataFrame:
    """Longest stretches of time in which at least two loans of a customer are in arrears throughout.

    ``episodes``: loan_id, application_id, started_at and cured_at (null: not yet over) of spells
    that don't overlap within a loan; ``customers``: application_id, customer_key. Returns
    customer_key, overlap_start, overlap_end (null: no end), loans (that were in arrears at any
    instant of it) and peak_loans. Spells without a length and loans without a customer are
    left out; stretches that touch are one.
    """
    spells = (episodes.filter("cured_at is null or cured_at > started_at")
              .join(customers.select("application_id", "customer_key"), "application_id")
              .select("customer_key", "loan_id", "application_id", "started_at", "cured_at"))
    changes = (spells.select("customer_key", F.col("started_at").alias("at"), F.lit(1).alias("change"))
               .unionByName(spells.filter("cured_at is not null")
                            .select("customer_key", F.col("cured_at").alias("at"), F.lit(-1).alias("change")))
               .groupBy("customer_key", "at").agg(F.sum("change").alias("change")))
    active = with_running(changes, ["customer_key"], ["at"], totals={"active": F.col("change")})
    before = F.col("active") - F.col("change")
    edges = active.select("customer_key", "at", "active", ((F.col("active") >= 2) & (before < 2)).cast("int").alias("opens"),
                          ((F.col("active") < 2) & (before >= 2)).alias("closes"))
    timeline = with_running(edges, ["customer_key"], ["at"], totals={"stretch": F.col("opens")})
    stretches = (timeline.filter("stretch > 0").groupBy("customer_key", "stretch")
                 .agg(F.min("at").alias("overlap_start"), F.min(F.when(F.col("closes"), F.col("at"))).alias("overlap_end"),
                      F.max("active").alias("peak_loans")))

    begins = timeline.select("customer_key", F.col("at").alias("started_at"),
                             (F.col("stretch") + (F.col("active") < 2).cast("int")).alias("first"))
    ends = timeline.select("customer_key", F.col("at").alias("cured_at"), (F.col("stretch") - F.col("opens")).alias("last"))
    covers = (spells.join(begins, ["customer_key", "started_at"]).join(ends, ["customer_key", "cured_at"], "left")
              .filter("last is null or first <= last").select("customer_key", "loan_id", "application_id", "started_at", "first", "last"))
    # A loan that is back in arrears within the same stretch counts there once.
    once = (with_previous(covers, ["customer_key", "loan_id", "application_id"], ["started_at"])
            .withColumn("first", F.greatest("first", F.col("_previous.last") + 1)).filter("last is null or first <= last"))
    joins = (once.select("customer_key", F.col("first").alias("stretch"), F.lit(1).alias("change"))
             .unionByName(once.filter("last is not null")
                          .select("customer_key", (F.col("last") + 1).alias("stretch"), F.lit(-1).alias("change")))
             .unionByName(stretches.select("customer_key", "stretch", F.lit(0).alias("change")))
             .groupBy("customer_key", "stretch").agg(F.sum("change").alias("change")))
    loans = with_running(joins, ["customer_key"], ["stretch"], totals={"loans": F.col("change")})
    return (stretches.join(loans, ["customer_key", "stretch"])
            .select("customer_key", "overlap_start", "overlap_end", "loans", "peak_loans"))
