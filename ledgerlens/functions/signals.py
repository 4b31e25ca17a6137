"""Row-level predicates for the bank's business rules.

They are SQL strings so that the published views and the DataFrame operators share one definition.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, lit

from ledgerlens.functions.columns import sql_text
from ledgerlens.policy import (
    DEFAULT_POLICY,
    FRAUD_REASONS,
    HIGH_AMOUNT_FAILED,
    HIGH_BALANCE,
    HIGH_VOLUME,
    OVER_LIMIT,
    SUSPICIOUS_STATUS,
    Policy,
)


def normalize_label_sql(column: str, policy: Policy = DEFAULT_POLICY) -> str:
    """Build SQL that right-trims a status or type for comparison and, by default, lowercases it."""
    return f"rtrim({column})" if policy.case_sensitive else f"lower(rtrim({column}))"


def has_status_sql(status: str, policy: Policy = DEFAULT_POLICY) -> str:
    return f"({normalize_label_sql('status', policy)} = {sql_text(status)})"


def fraud_reason_sql(policy: Policy = DEFAULT_POLICY) -> str:
    """Build SQL for the first fraud rule matched by ``amount``, ``status`` and ``limit_amount``."""
    known_statuses = ", ".join(map(sql_text, policy.known_statuses))
    high_amount_failed = (
        f"amount > {policy.failed_amount} AND {has_status_sql('failed', policy)}"
    )
    rules = {
        OVER_LIMIT: "amount > limit_amount",
        HIGH_AMOUNT_FAILED: high_amount_failed,
        SUSPICIOUS_STATUS: f"{normalize_label_sql('status', policy)} NOT IN ({known_statuses})",
    }
    return _first_matching_rule_sql(rules)


def vip_reason_sql(
    balance_col: str, volume_col: str, policy: Policy = DEFAULT_POLICY
) -> str:
    """Build SQL for the first VIP rule matched by a user's balance and outgoing volume."""
    rules = {
        HIGH_BALANCE: f"{balance_col} > {policy.vip_balance}",
        HIGH_VOLUME: f"{volume_col} > {policy.vip_volume}",
    }
    return _first_matching_rule_sql(rules)


def _first_matching_rule_sql(rules: dict[str, str]) -> str:
    branches = " ".join(
        f"WHEN {predicate} THEN {sql_text(reason)}"
        for reason, predicate in rules.items()
    )
    return f"CASE {branches} END"


def label(column: str) -> Column:
    return expr(normalize_label_sql(column))


def has_status(status: str, policy: Policy = DEFAULT_POLICY) -> Column:
    return expr(has_status_sql(status, policy))


def fraud_reason(policy: Policy = DEFAULT_POLICY) -> Column:
    return expr(fraud_reason_sql(policy))


def reason_rank(column: str = "fraud_reason") -> Column:
    """Return a fraud reason's zero-based rank in rule order, or null if there is no reason."""
    branches = (
        f"WHEN {sql_text(reason)} THEN {rank}"
        for rank, reason in enumerate(FRAUD_REASONS)
    )
    return expr(f"CASE {column} {' '.join(branches)} END")


def highest_priority_reason(column: str = "fraud_reason") -> Column:
    """Aggregate fraud reasons to the one with the highest rule priority."""
    return get(lit(list(FRAUD_REASONS)), F.min(reason_rank(column))).alias(column)
