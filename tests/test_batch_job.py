"""The quality job publishes all outputs of a run at once."""

import datetime as dt

import pytest

from loanflow.plans import batch_job
from loanflow.session import work_dir
from loanflow.sources.tables import read_feed_lines

AS_OF = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def test_readers_see_whole_runs_only(spark, odd, monkeypatch):
    target, lines = work_dir(spark, "quality-test"), read_feed_lines(spark, odd)
    assert batch_job.current_run(spark, target) is None

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(batch_job, "write_json_document", stop)
        with pytest.raises(InterruptedError):
            batch_job.run_quality_job(spark, lines, target, AS_OF)
    assert batch_job.current_run(spark, target) is None
    counts = dict(batch_job.restart_quality_job(spark, lines, target, AS_OF).collect())
    outputs = batch_job.quality_outputs(lines, AS_OF)
    assert counts == {name: df.count() for name, df in outputs.items()}
    first = batch_job.current_run(spark, target)
    with monkeypatch.context() as m:
        m.setattr(batch_job, "write_csv", stop)
        with pytest.raises(InterruptedError):
            batch_job.run_quality_job(spark, lines.limit(0), target, AS_OF)
    assert batch_job.current_run(spark, target) == first
    assert dict(batch_job.output_row_counts(spark, target).collect()) == counts
