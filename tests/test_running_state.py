"""Tables and reports that are kept current batch by batch."""

import random

from pyspark.sql import functions as F
from loanflow.operators.quality import quality_report
from loanflow.operators.running_quality import apply_quality_batch, quality_after_each_file
from loanflow.operators.validation import validate_applications
from tests.helpers import app_rows


def test_running_report_equals_a_report_per_file(spark, tmp_path):
    rng = random.Random(5)
    rows = []
    for seq in range(1, 121):
        row = dict(row_seq=seq, application_id=rng.choice([None, *"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]), source_file=f"f{(seq + rng.randrange(9)) // 20}",
                   credit_score=rng.choice([700.0] * 5 + [100.0]), customer_email=rng.choice(["a@example.org"] * 5 + [None]))
        rows += [row] * rng.choice([1, 1, 1, 2])
    want = {}
    for name in {r["source_file"] for r in rows}:
        last = max(r["row_seq"] for r in rows if r["source_file"] == name)
        report = quality_report(validate_applications(app_rows(spark, [r for r in rows if r["row_seq"] <= last]))).first()
        want[name] = (last, *report.summary_metrics, report.failures_by_type)
    for cuts in ([0, len(rows)], [0, 1, 50, 51, 52, len(rows)]):  # the second way also parts copies of a row
        root = str(tmp_path / f"quality-{len(cuts)}")
        for i, (low, high) in enumerate(zip(cuts[:-1], cuts[1:])):
            batch = app_rows(spark, rows[low:high])
            assert apply_quality_batch(spark, root, i, batch, buckets=4)
            assert not apply_quality_batch(spark, root, i, batch)
        got = {r.source_file: tuple(r)[1:] for r in quality_after_each_file(spark, root).collect()}
        assert got == want


def test_empty_batches(spark, tmp_path):
    root = str(tmp_path / "quality")
    assert quality_after_each_file(spark, root) is None
    nothing = app_rows(spark, [dict(application_id="A")]).filter(F.lit(False))
    assert apply_quality_batch(spark, root, 1, nothing) and quality_after_each_file(spark, root).count() == 0
    assert apply_quality_batch(spark, root, 2, app_rows(spark, [dict(application_id="A")]))
    assert [r.total_records_processed for r in quality_after_each_file(spark, root).collect()] == [1]
