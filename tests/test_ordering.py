"""Joins and lags that keep hot keys out of one task."""

from pyspark.sql import functions as F

from loanflow.operators.ordering import join_per_key, with_previous, with_running
from loanflow.operators.validation import validate_applications
from loanflow.sources.tables import file_row, read_applications
from tests.helpers import app_rows, assert_same_rows


def test_rows_without_a_key_are_spread_and_still_match(spark):
    rows = spark.range(4000).select(F.col("id").alias("row_seq"), F.when(F.col("id") % 4 == 0, F.lit("A")).alias("k"))
    per_key = spark.createDataFrame([("A", 1), (None, 2), ("B", 3)], "key string, v int")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        found = join_per_key(rows, per_key, "k", "key", "row_seq")
        got = found.groupBy("k", "v").count().collect()
        tasks = found.where("k is null").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {tuple(r) for r in got} == {("A", 1, 1000), (None, 2, 3000)}
    assert len(tasks) > 1 and max(r[1] for r in tasks) < 1500


def test_previous_row_across_partitions_with_null_keys_and_copies(spark):
    data = [("L", None if i % 2 else "A", i // 3, i) for i in range(60)]
    df = spark.createDataFrame(data + data[:5], "loan string, app string, at int, seq int")
    got = {r.seq: r["_previous"] and r["_previous"].seq
           for r in with_previous(df, ["loan", "app"], ["at", "seq"], partitions=7).collect()}
    assert got == {i: i - 2 if i > 1 else None for i in range(60)}


def test_running_values_across_partitions(spark):
    data = [("L" if i < 90 else f"K{i // 4}", None if i % 2 else "A", i // 3, i, i if i % 11 == 0 else None) for i in range(120)]
    df = spark.createDataFrame(data, "loan string, app string, at int, seq int, seen int")
    want, total, last = {}, {}, {}
    for loan, app, _, seq, seen in data:
        total[loan, app] = total.get((loan, app), 0) + seq
        last[loan, app] = last.get((loan, app)) if seen is None else seen
        want[seq] = (total[loan, app], last[loan, app])
    for partitions in (1, 13):
        found = with_running(df, ["loan", "app"], ["at", "seq"], {"total": F.col("seq")}, {"last_seen": F.col("seen")}, partitions)
        assert {r.seq: (r.total, r.last_seen) for r in found.collect()} == want


def test_watchlist_needs_no_join(spark, sf0001, capsys):
    from loanflow.plans import runners
    runners.risk_watchlist(spark, sf0001).explain()
    assert "Join" not in capsys.readouterr().out


def test_copies_are_told_apart_by_their_place_on_disk(spark, tmp_path):
    rows = app_rows(spark, [dict(row_seq=n, application_id=i) for n, i in
                            [(1, "A"), (1, "A"), (2, "A"), (3, None), (3, None), (4, "B"), (5, "C"), (5, "C"), (5, "C")]])
    for _ in range(2):  # copies within a file and in different files
        rows.repartition(3).write.mode("append").parquet(str(tmp_path / "loan_applications.parquet"))
    stored = read_applications(spark, str(tmp_path))
    placed = validate_applications(stored, place=file_row())
    assert_same_rows(placed.toPandas(), validate_applications(stored).toPandas())
    assert "hashpartitioning(row_seq" not in placed._jdf.queryExecution().toString()
    firsts = placed.filter("data_quality_flags not like '%id_duplicate%'").select("row_seq").collect()
    assert sorted(r.row_seq for r in firsts) == [1, 3, 4, 5]
