"""Column expressions: text, numbers, dates, buckets and rule flags."""

from loanflow.functions.columns import (
    bucket_severity,
    calendar_month_diff,
    delinquency_bucket,
    email_missing,
    five_digit_postal,
    half_up_fraction,
    half_up_quotient,
    month_label,
    nan_to_null,
    normalize_email,
    risk_category,
    severity_bucket,
    strict_iso_date,
    strip,
    usable_email,
    utc_date,
)
from loanflow.functions.flags import (
    APPLICATION_RULES,
    LMS_RULES,
    any_failed,
    failed_rules,
    pack_flags,
    rule_failed,
)

__all__ = [
    "APPLICATION_RULES", "LMS_RULES", "any_failed", "bucket_severity", "calendar_month_diff",
    "delinquency_bucket", "email_missing", "failed_rules", "five_digit_postal", "half_up_fraction",
    "half_up_quotient", "month_label", "nan_to_null", "normalize_email", "pack_flags", "risk_category",
    "rule_failed", "severity_bucket", "strict_iso_date", "strip", "usable_email", "utc_date",
]
