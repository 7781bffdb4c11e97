"""Column expressions shared by every job.

All of them are built from ``pyspark.sql.functions`` so they stay inside the
JVM and whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as whitespace when stripping text at both ends: the
# characters Python's str.isspace() accepts (ASCII controls \t \n \v \f \r,
# the separators \x1c-\x1f, space, NEL, no-break space and the Unicode space
# separators), written as a regex class valid in both Java and RE2.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)
_STRIP_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# The accepted e-mail shape: local part, '@', domain, '.', 2+ letter TLD.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"

# Installation types the origination system may send.
VALID_INSTALLATION_TYPES = ("solar_pv", "solar_battery", "heat_pump")

# Text that marks a missing e-mail after stripping.
MISSING_EMAIL_TEXTS = ("", "nan")

# Credit-score band edges (inclusive lower bounds) and valid score range.
RISK_BANDS = (("Excellent", 750), ("Good", 700), ("Fair", 650))
CREDIT_SCORE_RANGE = (300, 850)

# Delinquency buckets by days past due (inclusive upper bounds), in order of
# severity; null or non-positive days are Current.
DELINQUENCY_BUCKETS = ("Current", "Late", "Delinquent", "Default")
DELINQUENCY_LIMITS = (("Late", 30), ("Delinquent", 90))

# The time zone in which the portfolio's reference instant is read.
PORTFOLIO_ZONE = "Europe/Berlin"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove whitespace (see WHITESPACE_CLASS) at both ends; null stays null."""
    return F.regexp_replace(col_of(c), _STRIP_PATTERN, "")


def nan_to_null(c: Column | str) -> Column:
    """A double column with NaN read as null."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def normalize_email(c: Column | str) -> Column:
    """Stripped and lowercased e-mail; null stays null, blank becomes ''."""
    return F.lower(strip(c))


def email_missing(c: Column | str) -> Column:
    """Null, or empty or 'nan' once stripped."""
    return F.coalesce(strip(c), F.lit("")).isin(*MISSING_EMAIL_TEXTS)


def usable_email(c: Column | str) -> Column:
    """The normalised e-mail, or null when it does not name a customer."""
    norm = normalize_email(c)
    return F.when(~norm.isin(*MISSING_EMAIL_TEXTS), norm)


def five_digit_postal(c: Column | str) -> Column:
    """True when the stripped text is exactly five ASCII digits (null: False)."""
    return F.coalesce(strip(c).rlike("^[0-9]{5}$"), F.lit(False))


def risk_category(score: Column | str) -> Column:
    """Band a credit score; NaN and null are Unknown, out-of-range scores band too."""
    s = nan_to_null(score)
    out = F.when(s.isNull(), F.lit("Unknown"))
    for name, edge in RISK_BANDS:
        out = out.when(s >= edge, F.lit(name))
    return out.otherwise(F.lit("Poor"))


def delinquency_bucket(days_past_due: Column | str) -> Column:
    """Bucket days past due; null, NaN or <= 0 is Current."""
    d = nan_to_null(days_past_due)
    out = F.when(d.isNull() | (d <= 0), F.lit("Current"))
    for name, limit in DELINQUENCY_LIMITS:
        out = out.when(d <= limit, F.lit(name))
    return out.otherwise(F.lit("Default"))


def bucket_severity(bucket: Column | str) -> Column:
    """0 for Current up to 3 for Default."""
    b = col_of(bucket)
    out = None
    for rank, name in enumerate(DELINQUENCY_BUCKETS):
        out = F.when(b == name, F.lit(rank)) if out is None else out.when(b == name, F.lit(rank))
    return out


def severity_bucket(rank: Column | str) -> Column:
    """Inverse of bucket_severity."""
    r = col_of(rank)
    return F.element_at(F.array(*[F.lit(b) for b in DELINQUENCY_BUCKETS]), r + 1)


def strict_iso_date(c: Column | str) -> Column:
    """Parse exactly 'yyyy-MM-dd' naming a real calendar date, else null.

    Padding, other layouts, time parts, non-ASCII digits and impossible days
    such as 30 February all give null; nothing raises.
    """
    c = col_of(c)
    return F.when(c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def month_label(d: Column | str) -> Column:
    """'yyyy-MM' of a date; null stays null."""
    return F.date_format(col_of(d), "yyyy-MM")


def utc_date(ts: Column | str) -> Column:
    """Calendar day in UTC of a timestamp, independent of the session zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def calendar_month_diff(later_year: Column, later_month: Column, d: Column | str) -> Column:
    """12 x (year difference) + month difference, ignoring the day."""
    d = col_of(d)
    return ((later_year - F.year(d)) * 12 + later_month - F.month(d)).cast("int")


def zoned_year_month(instant: _dt.datetime, zone: str = PORTFOLIO_ZONE) -> tuple[int, int]:
    """Year and month of an instant read in the given zone."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=_dt.timezone.utc)
    local = instant.astimezone(ZoneInfo(zone))
    return local.year, local.month


def half_up_fraction(num: Column, den: Column, places: int, scale: int = 1) -> Column:
    """scale x num / den rounded half-up to ``places`` decimals, exactly.

    For non-negative integer counts. The rounding works on the exact fraction
    with integer arithmetic, so no binary floating-point tie is mis-rounded.
    Null when den is zero or null.
    """
    factor = scale * (10 ** places)
    top = num.cast("decimal(38,0)") * F.lit(2 * factor).cast("decimal(38,0)") + den.cast("decimal(38,0)")
    bottom = den.cast("decimal(38,0)") * F.lit(2).cast("decimal(38,0)")
    # floor(top / bottom) without a rounded intermediate: the difference is
    # an exact multiple of bottom.
    k = F.when(den > 0, ((top - F.pmod(top, bottom)) / bottom).cast("long"))
    return (k / F.lit(10 ** places)).cast("double")


def half_up_quotient(num: Column, den: Column, places: int) -> Column:
    """num / den for doubles (or counts), rounded half away from zero.

    Uses decimal arithmetic; null when den is null or zero.
    """
    n = num.cast("decimal(20,2)")
    d = den.cast("decimal(20,2)")
    q = F.when(d != 0, n / d)
    return F.round(q, places).cast("double")
