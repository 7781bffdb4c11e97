"""The loan portfolio over export files that may be delivered again in corrected form.

A delivery holds whole files of one or both feeds. Each replaces all earlier rows of its
namesake. Typed rows are kept in buckets by file, the portfolio in buckets by application id.
Only ids that a delivery can change are computed again: those of rows that it adds, removes
or alters, and those whose updates share a loan id with such a row.

The log of the portfolio is written last and decides what is in force, so a stopped delivery
can be applied again. Buckets of earlier deliveries stay, so any delivery's changes can be listed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.operators.buckets import BUCKETS, BucketTable
from loanflow.operators.components import staged
from loanflow.operators.upsert import portfolio_of_ids, replace_ids
from loanflow.session import join_path, work_dir
from loanflow.sources.feed_csv import parse_feed

_POSITION = "_position"


def _portfolio_table(spark: SparkSession, root: str, buckets: int = BUCKETS, upto: int | None = None) -> BucketTable:
    return BucketTable(spark, join_path(root, "portfolio"), "application_id", buckets, upto)


def _replace_files(spark: SparkSession, root: str, feed: str, last: int | None, number: int, lines: DataFrame,
                   folder: str, buckets: int) -> tuple[DataFrame, DataFrame]:
    """Put the files of ``lines`` in place of their namesakes; all rows of the feed afterwards, and those that differ."""
    path = join_path(root, feed)
    # Before the first delivery nothing counts, not even what a stopped one has written.
    table = BucketTable(spark, path, "file_name", buckets, upto=-1 if last is None else last)
    files = lines.filter(F.col("feed") == feed).select("file_name").distinct()
    touched = table.touched(files)
    new = staged(parse_feed(lines, feed), folder, feed)
    old, rows = table.read(touched), new
    differ = new
    if old is not None:
        rows = old.join(files, "file_name", "left_anti").select(*new.columns).unionByName(new)
        replaced = old.join(files, "file_name", "left_semi").select(*new.columns)
        # A row of a file is the same in both deliveries if it occurs twice here.
        differ = (replaced.unionByName(new).groupBy(*new.columns).agg(F.count(F.lit(1)).alias("_times"))
                  .filter("_times = 1").drop("_times"))
    table.write(number, rows, touched)
    position = F.struct("file_name", "line_no")
    return BucketTable(spark, path, "file_name", upto=number).read().withColumn(_POSITION, position), differ


def apply_delivery(spark: SparkSession, root: str, number: int, lines: DataFrame, as_of: dt.datetime,
                   buckets: int = BUCKETS) -> bool:
    """Take in a delivery of whole files and bring the portfolio below ``root`` up to date.

    ``lines`` has the columns ``feed, file_name, line_no, line``. Deliveries are numbered upwards
    from 0 or more. Returns False, and changes nothing, when the delivery was already applied.
    All deliveries to one ``root`` take the same ``as_of``, as rows that do not change keep theirs.
    """
    portfolio = _portfolio_table(spark, root, buckets)
    if portfolio.batch is not None and portfolio.batch >= number:
        return False
    folder = work_dir(spark, "delivery")
    apps, apps_differ = _replace_files(spark, root, "applications", portfolio.batch, number, lines, folder, buckets)
    updates, updates_differ = _replace_files(spark, root, "lms_updates", portfolio.batch, number, lines, folder, buckets)
    loans = updates_differ.select(F.col("loan_id").alias("_loan")).distinct()
    same_loan = updates.join(loans, F.col("loan_id").eqNullSafe(F.col("_loan")), "left_semi")
    ids = [df.select("application_id") for df in (apps_differ, updates_differ, same_loan)]
    touched = staged(ids[0].unionByName(ids[1]).unionByName(ids[2]).distinct(), folder, "touched")
    fresh = portfolio_of_ids(apps, updates, touched, as_of, order=_POSITION, copies=False)
    fresh = fresh.drop("file_name_lms", "line_no_lms", _POSITION, f"{_POSITION}_lms")
    replace_ids(portfolio, number, fresh, touched)
    return True


def read_portfolio(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored portfolio, one row per approved application row; None before the first delivery."""
    return _portfolio_table(spark, root).read()


def portfolio_changes(spark: SparkSession, root: str, number: int) -> DataFrame:
    """What delivery ``number`` did to the portfolio: a row per row added, removed or changed, with its balances.

    Only the buckets that the delivery rewrote are read.
    """
    after, before = (_portfolio_table(spark, root, upto=n) for n in (number, number - 1))
    rewritten = [b for b, folder in after.folders.items() if before.folders.get(b) != folder]
    new = after.read(rewritten)
    if new is None:
        raise ValueError(f"no delivery up to {number} below {root}")
    old = before.read(rewritten)
    old = new.limit(0) if old is None else old
    key = ["file_name", "line_no"]

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*key, F.struct(*new.columns).alias(name))

    both = side(old, "old").join(side(new, "new"), key, "full")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        *key, "change", F.col("old.estimated_remaining_balance").alias("balance_before"),
        F.col("new.estimated_remaining_balance").alias("balance_after"))
