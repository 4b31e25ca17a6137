"""Thresholds for the bank's fraud, VIP and blocking rules."""

from dataclasses import dataclass

# Fraud reasons, in order of rule precedence.
OVER_LIMIT = "Over limit"
HIGH_AMOUNT_FAILED = "High amount failed"
SUSPICIOUS_STATUS = "Suspicious status"
FRAUD_REASONS = (OVER_LIMIT, HIGH_AMOUNT_FAILED, SUSPICIOUS_STATUS)

# VIP reasons, in order of rule precedence.
HIGH_BALANCE = "High balance"
HIGH_VOLUME = "High transaction volume"

EXCESSIVE_FAILURES = "Excessive failed transactions"


@dataclass(frozen=True)
class Policy:
    """Business rule configuration. An amount must be strictly above a threshold to meet it.

    Attributes:
        failed_amount: a failed transaction above this amount is a fraud signal.
        known_statuses: expected transaction statuses; any other status is a fraud signal.
        case_sensitive: whether the rules distinguish ``FAILED`` from ``failed``.
        high_balance: balance threshold for the ``vip_users`` table.
        vip_balance: balance threshold for the stricter VIP view.
        vip_volume: total outgoing amount threshold for the VIP view.
        inactive_days: days with no outgoing transaction after which a user is listed for blocking.
        min_failures: minimum number of failed transactions for a user to be listed for blocking.
    """

    failed_amount: int = 14_000_000
    known_statuses: tuple[str, ...] = ("success", "pending", "failed")
    case_sensitive: bool = False
    high_balance: int = 500_000_000
    vip_balance: int = 800_000_000
    vip_volume: int = 100_000_000
    inactive_days: int = 90
    min_failures: int = 5


DEFAULT_POLICY = Policy()
