"""Corrections for malformed customer e-mails, by an edit-distance join.

Two texts that differ by at most k single-character edits have a common remainder after
deleting at most k characters from each. So both sides are joined on a hash of these
remainders, and the pairs found are checked by their real distance. What most addresses have
in common, such as a frequent domain, brings no pairs together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanflow.functions.columns import EMAIL_PATTERN, email_missing, five_digit_postal, normalize_email, strip

#: Largest number of edits between a malformed e-mail and its correction.
MOST_EDITS = 2


def remainders(text: Column, edits: int) -> Column:
    """Array of the texts left after deleting up to ``edits`` characters; each set of places is deleted once."""
    start = F.array(F.struct(text.alias("text"), F.lit(1).alias("place")))
    layers = [start]
    for _ in range(edits):
        shorter = F.transform(layers[-1], lambda x: F.transform(
            F.filter(F.sequence(x["place"], F.greatest(F.char_length(x["text"]), x["place"])), lambda i: i <= F.char_length(x["text"])),
            lambda i: F.struct(F.concat(F.substring(x["text"], F.lit(1), i - 1), F.substring(x["text"], i + 1, F.char_length(x["text"])))
                               .alias("text"), i.alias("place"))))
        layers.append(F.flatten(shorter))
    return F.array_distinct(F.transform(F.concat(*layers), lambda x: x["text"]))


def email_corrections(apps: DataFrame, edits: int = MOST_EDITS) -> DataFrame:
    """Valid e-mails within ``edits`` edits of a malformed one filed under the same postal code.

    Returns broken_email, postal_code, suggested_email, distance and affected_rows (the
    application rows with that e-mail and code). E-mails are compared stripped and lowercased.
    All candidates are listed; rows without a usable postal code are left out.
    """
    rows = (apps.filter(five_digit_postal("postal_code") & ~email_missing("customer_email"))
            .select(normalize_email("customer_email").alias("email"), strip("postal_code").alias("postal_code"),
                    strip("customer_email").rlike(EMAIL_PATTERN).alias("valid")))
    broken = rows.filter(~F.col("valid")).groupBy("email", "postal_code").agg(F.count(F.lit(1)).alias("affected_rows"))
    # Only lengths that a correction can have are worth taking apart.
    sizes = (broken.select("postal_code", F.explode(F.sequence(F.char_length("email") - edits, F.char_length("email") + edits)).alias("size"))
             .distinct())
    valid = (rows.filter("valid").select("email", "postal_code", F.char_length("email").alias("size")).distinct()
             .join(sizes, ["postal_code", "size"], "left_semi"))

    def taken_apart(emails: DataFrame, name: str) -> DataFrame:
        # Few bytes become many rows here, so the partitions must not be merged by their size.
        tasks = int(emails.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        parts = emails.repartition(tasks, "postal_code", "email").select("postal_code", F.col("email").alias(name), F.explode(remainders(F.col("email"), edits)).alias("rest"))
        return parts.select("postal_code", name, F.xxhash64("rest").alias("rest"))

    # Sizes are judged before e-mails are taken apart, so without the hint the many remainders would be broadcast.
    pairs = (taken_apart(broken, "broken_email").join(taken_apart(valid, "suggested_email").hint("merge"), ["postal_code", "rest"])
             .select("broken_email", "postal_code", "suggested_email").distinct()
             .withColumn("distance", F.levenshtein("broken_email", "suggested_email"))
             .filter(F.col("distance").between(1, edits)))
    counts = broken.withColumnRenamed("email", "broken_email")
    return pairs.join(counts, ["broken_email", "postal_code"]).select(
        "broken_email", "postal_code", "suggested_email", "distance", "affected_rows")
