"""The whole quality job over delivered export files.

``run_quality_job`` parses both feeds from their raw lines, flags, enriches,
builds the portfolio and the quality report, and writes every output below a
target folder:

* ``cleaned_applications`` and ``loan_portfolio`` as header CSV,
* ``data_quality_summary`` as header CSV,
* ``data_quality_report`` as one JSON document,
* ``rejected_lines`` (over-long lines of both feeds) as Parquet, the
  quarantine for lines the parser skips.

Every run writes to a folder of its own below the target. When all its outputs are
finished, one row in the log ``published`` names it as the current run. So readers see
all outputs of the old run or all of the new one, and what a stopped run left behind is
never read. ``restart_quality_job`` runs the job again and returns the rows that each
output holds afterwards.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanflow.functions.flags import APPLICATION_RULES
from loanflow.operators.components import staged
from loanflow.operators.portfolio import build_portfolio, cleaned_applications
from loanflow.operators.quality import quality_report, rule_counts
from loanflow.operators.validation import validate_applications, validate_lms
from loanflow.session import join_path
from loanflow.sources.feed_csv import parse_feed, read_export_folder, rejected_lines
from loanflow.sources.sinks import is_complete, read_json_document, write_csv, write_json_document, write_parquet

OUTPUTS = ("cleaned_applications", "loan_portfolio", "data_quality_summary", "data_quality_report")

REPORT_SCHEMA = T.StructType([
    T.StructField("summary_metrics", T.StructType([
        T.StructField("total_records_processed", T.LongType()),
        T.StructField("total_problematic_records", T.LongType()),
        T.StructField("overall_health_percentage", T.DoubleType()),
    ])),
    T.StructField("failures_by_type", T.ArrayType(T.StructType([
        T.StructField("issue_type", T.StringType()),
        T.StructField("failure_count", T.LongType()),
    ]))),
    T.StructField("problematic_application_ids", T.ArrayType(T.StringType())),
])

# Position of a file row in delivery order: files by name, lines by number.
_POSITION = "_position"


def parsed_feeds(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed application and servicing rows with their delivery position."""
    pos = F.struct(F.col("file_name"), F.col("line_no"))
    apps = parse_feed(lines, "applications").withColumn(_POSITION, pos)
    updates = parse_feed(lines, "lms_updates").withColumn(_POSITION, pos)
    return apps, updates


def _flagged_outputs(lines: DataFrame, as_of: dt.datetime, folder: str | None = None) -> list[DataFrame]:
    """Validated and enriched applications and the portfolio; with ``folder``, steps used twice are written there."""
    keep = (lambda df, name: staged(df, folder, name)) if folder else (lambda df, name: df)
    apps, updates = parsed_feeds(lines)
    apps = keep(apps, "applications")
    validated = keep(validate_applications(apps, order=_POSITION, copies=False), "validated")
    cleaned = cleaned_applications(validated, as_of)
    lms = validate_lms(updates, apps, order=_POSITION, copies=False)
    return [validated, cleaned, build_portfolio(cleaned, lms, as_of, order=_POSITION)]


def quality_outputs(lines: DataFrame, as_of: dt.datetime, folder: str | None = None) -> dict[str, DataFrame]:
    """The four outputs of the job as DataFrames.

    With ``folder``, parsed and validated applications are written there once and read by all outputs.
    """
    validated, cleaned, portfolio = _flagged_outputs(lines, as_of, folder)
    return {
        "cleaned_applications": cleaned.drop(_POSITION),
        "loan_portfolio": portfolio.drop(_POSITION, f"{_POSITION}_lms"),
        "data_quality_summary": rule_counts(validated, "data_quality_flags", APPLICATION_RULES).coalesce(1),
        "data_quality_report": quality_report(validated),
    }


def portfolio_from_folders(spark: SparkSession, applications: str, lms_updates: str, target: str,
                           as_of: dt.datetime) -> DataFrame:
    """Write the loan portfolio of two folders of CSV export files, one per feed, and return it.

    Rows keep their ``file_name`` and ``line_no``, which also give the delivery order.
    Lines with more fields than their header are left out and written to ``rejected_lines``.
    Both outputs are published together below ``target``, as those of ``run_quality_job``.
    """
    lines = read_export_folder(spark, applications, "applications").unionByName(
        read_export_folder(spark, lms_updates, "lms_updates"))
    run = f"run-{uuid.uuid4().hex[:12]}"
    folder = join_path(target, run)
    lines = staged(lines, join_path(folder, "staged"), "lines")
    portfolio = _flagged_outputs(lines, as_of, join_path(folder, "staged"))[2]
    written = staged(portfolio.drop("file_name_lms", "line_no_lms", _POSITION, f"{_POSITION}_lms"), folder, "loan_portfolio")
    write_parquet(rejected_lines(lines), join_path(folder, "rejected_lines"))
    _publish(spark, target, run)
    return written


def run_quality_job(spark: SparkSession, lines: DataFrame, target: str, as_of: dt.datetime) -> DataFrame:
    """Run the job, publish every output below ``target`` and return the summary metrics."""
    run = f"run-{uuid.uuid4().hex[:12]}"
    folder = join_path(target, run)
    outputs = quality_outputs(lines, as_of, join_path(folder, "staged"))
    write_parquet(rejected_lines(lines), join_path(folder, "rejected_lines"))
    for name in ("cleaned_applications", "loan_portfolio", "data_quality_summary"):
        write_csv(outputs[name], join_path(folder, name))
    write_json_document(outputs["data_quality_report"], join_path(folder, "data_quality_report"))
    _publish(spark, target, run)
    report = read_json_document(spark, join_path(folder, "data_quality_report"), REPORT_SCHEMA)
    return report.select("summary_metrics.*")


def _publish(spark: SparkSession, target: str, run: str) -> None:
    row = spark.range(1).select(F.lit(run).alias("run"), F.lit(time.time_ns()).alias("finished"))
    row.coalesce(1).write.mode("append").parquet(join_path(target, "published"))


def current_run(spark: SparkSession, target: str) -> str | None:
    """The folder of the last run that finished below ``target``, or None."""
    if not is_complete(spark, join_path(target, "published")):
        return None
    log = spark.read.schema("run string, finished bigint").parquet(join_path(target, "published"))
    run = log.agg(F.max_by("run", "finished")).first()[0]
    return run and join_path(target, run)


def output_row_counts(spark: SparkSession, target: str) -> DataFrame:
    """Rows held by each output of the current run below ``target`` (1 for the report)."""
    folder = current_run(spark, target)
    if folder is None:
        raise FileNotFoundError(f"no finished run below {target}")
    counts = []
    for name in OUTPUTS:
        path = join_path(folder, name)
        if name == "data_quality_report":
            df = spark.read.schema(REPORT_SCHEMA).json(path)
        else:
            df = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(path)
        counts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("output_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def restart_quality_job(spark: SparkSession, lines: DataFrame, target: str, as_of: dt.datetime) -> DataFrame:
    """Run the job after a stopped attempt; return the rows per output afterwards."""
    run_quality_job(spark, lines, target, as_of)
    return output_row_counts(spark, target)
