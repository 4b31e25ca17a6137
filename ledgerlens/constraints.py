"""Primary and foreign key constraints for the bank's tables."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

# SQL predicate suffix for the valid key range (signed 32-bit integers).
INT_RANGE = f"BETWEEN {-(2**31)} AND {2**31 - 1}"


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that ``table.column`` references the primary key of ``parent``."""

    name: str
    table: str
    column: str
    parent: str


@dataclass(frozen=True)
class Constraints:
    """Primary key columns by table, and foreign keys. All keys are non-null 32-bit integers."""

    primary_keys: Mapping[str, str]
    foreign_keys: tuple[ForeignKey, ...] = ()

    def among(self, tables: Collection[str]) -> "Constraints":
        """Return the constraints that involve only the given tables."""
        return Constraints(
            {table: key for table, key in self.primary_keys.items() if table in tables},
            tuple(
                fk
                for fk in self.foreign_keys
                if fk.table in tables and fk.parent in tables
            ),
        )

    def parents(self) -> dict[str, list[str]]:
        """Map each table to the parent tables it references."""
        return {
            t: [fk.parent for fk in self.foreign_keys_of(t)] for t in self.primary_keys
        }

    def foreign_keys_of(self, table: str) -> list[ForeignKey]:
        return [fk for fk in self.foreign_keys if fk.table == table]

    def key_columns(self, table: str) -> list[str]:
        columns = [
            self.primary_keys[table],
            *(fk.column for fk in self.foreign_keys_of(table)),
        ]
        return list(dict.fromkeys(columns))


# Key constraints for the six source tables and three derived tables.
BANK_CONSTRAINTS = Constraints(
    primary_keys={
        "users": "id",
        "cards": "id",
        "transactions": "id",
        "scheduled_payments": "id",
        "logs": "id",
        "reports": "id",
        "fraud_detection": "transaction_id",
        "vip_users": "user_id",
        "blocked_users": "card_id",
    },
    foreign_keys=(
        ForeignKey("fk_cards_users", "cards", "user_id", "users"),
        ForeignKey(
            "fk_transactions_from_card", "transactions", "from_card_id", "cards"
        ),
        ForeignKey("fk_transactions_to_card", "transactions", "to_card_id", "cards"),
        ForeignKey("fk_sched_payments_card", "scheduled_payments", "card_id", "cards"),
        ForeignKey("fk_logs_transaction", "logs", "transaction_id", "transactions"),
        ForeignKey("fk_vip_users", "vip_users", "user_id", "users"),
    ),
)
