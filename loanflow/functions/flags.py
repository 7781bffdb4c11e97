"""Packing named rule results into a JSON flag column and reading them back.

A rule is a name paired with a boolean column. A row's flags are a JSON object
naming every rule that fails with value true, in rule order; a clean row gets
'{}'. A rule whose predicate is null does not fail.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rule names of the application feed, in check order.
APPLICATION_RULES = (
    "id_missing",
    "id_duplicate",
    "negative_loan_amount",
    "credit_score_out_of_range",
    "invalid_postal_code",
    "invalid_installation_type",
    "invalid_system_size",
    "email_missing",
    "invalid_email_format",
)

# Rule names of the servicing feed, in check order.
LMS_RULES = (
    "duplicate_loan_id",
    "unlinked_application",
    "balance_exceeds_original",
)


def pack_flags(rules: Sequence[tuple[str, Column]]) -> Column:
    """'{"rule": true, ...}' for the failing rules, '{}' for none."""
    parts = [F.when(F.coalesce(cond, F.lit(False)), F.lit(f'"{name}":true')) for name, cond in rules]
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def rule_failed(flags: Column | str, rule: str) -> Column:
    """True when the packed flags name ``rule``."""
    flags = F.col(flags) if isinstance(flags, str) else flags
    return flags.contains(f'"{rule}":true')


def failed_rules(flags: Column | str, rules: Sequence[str]) -> Column:
    """Array of the rule names the packed flags contain, in rule order."""
    arr = F.array(*[F.when(rule_failed(flags, r), F.lit(r)) for r in rules])
    return F.filter(arr, lambda x: x.isNotNull())


def any_failed(flags: Column | str) -> Column:
    """True when at least one rule failed."""
    flags = F.col(flags) if isinstance(flags, str) else flags
    return flags != F.lit("{}")
