"""Parse raw export-file lines of both feeds as CSV, file by file.

Input is a table of lines (``feed, file_name, line_no, line``), which
``read_export_folder`` makes from a folder of files. Line 1 of each
file is its header and names the fields in order, so columns are bound by
name per file: files may order their columns differently. The rules:

* one trailing carriage return is removed from every line;
* blank or whitespace-only lines are skipped;
* fields split at commas outside double quotes; a quoted field loses its
  quotes and a doubled quote inside becomes one;
* a line with more fields than its header is rejected (quarantined), one
  with fewer gets nulls for the missing trailing columns;
* a field exactly equal to a missing-value token is null;
* numeric fields are trimmed of spaces and read as decimal numbers (else
  null); integer fields take whole values only; dates are strict
  ``yyyy-MM-dd``; text fields stay as they are.

Everything is expressed with built-in functions; the only join pairs each
line with its file's header (one row per file).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanflow.functions.columns import strict_iso_date

# Field texts read as missing values.
NULL_TOKENS = (
    "", "NULL", "null", "None", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Column types of the application export, in the usual header order.
APPLICATION_FIELDS = (
    ("application_id", "string"), ("customer_email", "string"), ("installer_partner_id", "string"),
    ("installation_type", "string"), ("system_size_kwp", "double"), ("loan_amount_eur", "double"),
    ("loan_term_months", "int"), ("application_date", "date"), ("credit_score", "double"),
    ("annual_income_eur", "double"), ("postal_code", "string"), ("status", "string"),
)

# Column types of the servicing export; the disbursement date stays text and
# is parsed by the servicing checks.
LMS_FIELDS = (
    ("loan_id", "string"), ("application_id", "string"), ("disbursement_date", "string"),
    ("current_balance_eur", "double"), ("days_past_due", "double"), ("payment_status", "string"),
    ("last_payment_date", "date"), ("next_payment_due", "date"),
)

FEEDS = {"applications": APPLICATION_FIELDS, "lms_updates": LMS_FIELDS}

# A comma and the field behind it, read from the left: commas between double
# quotes belong to the field, and an open quote runs to the end of the line.
_FIELD = ',((?:[^,"]++|"[^"]*+(?:"|$))*+)'
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def clean_line(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def is_blank(text: Column) -> Column:
    return text.rlike("^[ \\t\\n\\x0B\\f\\r]*$")


def split_fields(text: Column) -> Column:
    """CSV fields of a line: split outside quotes, then unquote.

    Lines without a quote (most of them) take a plain comma split; only
    quoted lines pay for the quote-aware pattern.
    """
    open_quote = lambda f: F.pmod(F.length(f) - F.length(F.replace(f, F.lit('"'), F.lit(""))), F.lit(2)) == 1
    fields = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1))
    quoted = F.transform(fields, lambda f: F.when(
        f.startswith('"') & (f.rlike('"$') | open_quote(f)),
        F.regexp_replace(F.regexp_replace(f, '^"|"$', ""), '""', '"')).otherwise(f))
    return F.when(text.contains('"'), quoted).otherwise(F.split(text, ",", -1))


def null_token(field: Column) -> Column:
    return F.when(~field.isin(*NULL_TOKENS), field)


def typed_fields(rows: DataFrame, spec: Sequence[tuple[str, str]]) -> DataFrame:
    """``rows`` with the raw fields named in ``spec`` read as their kind (string, double, int or date).

    Each step reads columns of the step before, so no field is cleaned or converted more than once.
    """
    kinds = dict(spec)
    numeric = [name for name, kind in spec if kind in ("double", "int")]
    rows = rows.withColumns({name: null_token(F.col(name)) for name in kinds})
    rows = rows.withColumns({name: F.trim(name) for name in numeric})
    rows = rows.withColumns({name: F.when(F.col(name).rlike(_DECIMAL), F.col(name).try_cast("double")) for name in numeric})
    whole = lambda n: (n == F.floor(n)) & (F.abs(n) <= 2147483647)
    return rows.withColumns(
        {name: F.when(whole(F.col(name)), F.col(name).cast("long").cast("int")) for name, kind in spec if kind == "int"}
        | {name: strict_iso_date(name) for name, kind in spec if kind == "date"})


def read_export_folder(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """The lines of all CSV files in ``folder`` as (feed, file_name, line_no, line).

    Large files are read in blocks by several tasks. Lines are numbered within their
    block, and the lines of a file's earlier blocks are added.
    """
    at = F.col("_metadata")
    # File names come percent-encoded, but with a plain "+".
    name = F.url_decode(F.replace(at["file_name"], F.lit("+"), F.lit("%2B")))
    raw = (spark.read.option("lineSep", "\n").text(folder)
           .select(name.alias("file_name"), at["file_block_start"].alias("_block"),
                   F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line")))
    in_file = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_lines"))
               .select("file_name", "_block", F.coalesce(F.sum("_lines").over(in_file), F.lit(0)).alias("_earlier")))
    in_block = F.row_number().over(Window.partitionBy("file_name", "_block").orderBy("_at"))
    return (raw.withColumn("_no", in_block).join(earlier, ["file_name", "_block"])
            .select(F.lit(feed).alias("feed"), "file_name", (F.col("_earlier") + F.col("_no")).alias("line_no"), "line"))


def split_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``text`` (without the carriage return), ``blank``, ``fields`` and ``field_count``.

    Lines already split stay as they are, so a job with several outputs can split once and keep the result.
    """
    if "fields" in lines.columns:
        return lines
    return (lines.withColumn("text", clean_line(F.col("line")))
            .withColumn("blank", is_blank(F.col("text")))
            .withColumn("fields", split_fields(F.col("text")))
            .withColumn("field_count", F.size("fields")))


def annotate_lines(lines: DataFrame) -> DataFrame:
    """Lines with their fields, field count and their file's header fields.

    Adds the columns of ``split_lines``, ``header`` and ``header_fields``; blank
    lines keep ``field_count`` but are marked by ``blank``.
    """
    prepared = split_lines(lines)
    headers = (prepared.filter(F.col("line_no") == 1)
               .select(F.col("file_name").alias("_hfile"), F.col("fields").alias("header"),
                       F.col("field_count").alias("header_fields")))
    return prepared.join(headers, prepared["file_name"] == headers["_hfile"], "left").drop("_hfile")


def parse_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Typed rows of one feed: ``file_name, line_no`` plus the feed's columns.

    Header lines, blank lines and over-long lines are left out.
    """
    spec = FEEDS[feed]
    data = (annotate_lines(lines.filter(F.col("feed") == feed))
            .filter((F.col("line_no") > 1) & ~F.col("blank") & (F.col("field_count") <= F.col("header_fields"))))
    # A field that the header does not name is at place -1, where there is none.
    place = lambda name: F.array_position("header", F.lit(name)).cast("int") - 1
    raw = data.select("file_name", "line_no", *[F.get("fields", place(name)).alias(name) for name, _ in spec])
    return typed_fields(raw, spec)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Data lines of both feeds with more fields than their file's header."""
    data = annotate_lines(lines)
    return (data.filter((F.col("line_no") > 1) & ~F.col("blank")
                        & (F.col("field_count") > F.col("header_fields")))
            .select("feed", "file_name", "line_no", F.col("field_count").cast("int").alias("field_count"),
                    F.col("header_fields").cast("int").alias("expected_fields"),
                    F.col("text").alias("line")))


def file_audit(lines: DataFrame) -> DataFrame:
    """Per export file: header width and counts of data, blank, rejected, short and kept lines."""
    data = annotate_lines(lines)
    is_data = F.col("line_no") > 1
    non_blank_data = is_data & ~F.col("blank")
    return (data.groupBy("feed", "file_name")
            .agg(F.max(F.when(F.col("line_no") == 1, F.col("field_count"))).cast("int").alias("header_fields"),
                 F.count_if(is_data).alias("data_lines"),
                 F.count_if(is_data & F.col("blank")).alias("blank_lines"),
                 F.count_if(non_blank_data & (F.col("field_count") > F.col("header_fields"))).alias("rejected_lines"),
                 F.count_if(non_blank_data & (F.col("field_count") < F.col("header_fields"))).alias("short_lines"))
            .withColumn("kept_rows", F.col("data_lines") - F.col("blank_lines") - F.col("rejected_lines")))
