"""Applications proposed for servicing updates whose link is broken or missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.functions.columns import strip
from loanflow.operators.ordering import join_per_key


def repaired_links(updates: DataFrame, apps: DataFrame) -> DataFrame:
    """One row per servicing update without an application of its id, with the ids it may have meant.

    First those that are equal but for case and outer white space (link_basis ``id_text``), else
    those that other updates of the same loan carry (``loan_id``). An application is proposed
    only if it is the one candidate, because different loans share legacy loan ids. Returns
    row_seq, loan_id, application_id, link_basis, candidates and proposed_application_id.
    """
    plain = lambda c: F.lower(strip(c))
    ids = apps.filter("application_id is not null").select("application_id").distinct()
    rows = updates.select("row_seq", "loan_id", "application_id")
    linked = rows.join(ids, "application_id", "left_semi")
    known = ids.select(F.col("application_id").alias("known_id"), F.lit(True).alias("known"))
    broken = (join_per_key(rows, known, "application_id", "known_id", "row_seq").filter("known is null").drop("known")
              .distinct().withColumn("id_text", plain("application_id")))
    found = lambda rows, key, name: rows.groupBy(F.col(key).alias(f"{name}_key")).agg(
        F.count_distinct("application_id").alias(f"{name}_ids"), F.min("application_id").alias(f"{name}_first"))
    by_text = found(ids.withColumn("id_text", plain("application_id")), "id_text", "text")
    by_loan = found(linked.filter("loan_id is not null"), "loan_id", "loan")
    both = join_per_key(join_per_key(broken, by_text, "id_text", "text_key", "row_seq"), by_loan, "loan_id", "loan_key", "row_seq")
    basis = F.when(F.col("text_ids").isNotNull(), "id_text").when(F.col("loan_ids").isNotNull(), "loan_id")
    count = F.coalesce("text_ids", "loan_ids", F.lit(0))
    return both.select("row_seq", "loan_id", "application_id", basis.alias("link_basis"), count.alias("candidates"),
                       F.when(count == 1, F.coalesce("text_first", "loan_first")).alias("proposed_application_id"))
