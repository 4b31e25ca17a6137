"""Data quality checks for incoming deliveries, stored tables and the load audit.

Jobs that compare a delivery with the bank's tables read the delivery from ``inbox``, if given.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.columns import cast_decimals_to_double
from ledgerlens.jobs.defaults import AS_OF, get_warehouse
from ledgerlens.operators import (
    delivery_cells,
    delivery_effects,
    delivery_shape,
    integrity,
    reliability,
)
from ledgerlens.operators.customers import blocked_cards
from ledgerlens.operators.integrity_report import integrity_report as count_violations
from ledgerlens.operators.rules import rule_tables
from ledgerlens.plans import keys
from ledgerlens.sources.dataset import Dataset
from ledgerlens.sources.delivery import open_delivery


def decode_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source column's decoded name, cleaning rule and drift from the manifest."""
    dataset = Dataset(spark, data_dir)
    return delivery_shape.detect_header_drift(
        dataset.read("source_manifest"), dataset.read("source_files")
    )


def infer_source_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each source column from all of its values."""
    return delivery_cells.infer_source_schema(open_delivery(spark, data_dir))


def coerce_numeric_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse source balances, coercing invalid values to null, not 0, and apply the balance rules."""
    return cast_decimals_to_double(
        delivery_effects.parse_balances(open_delivery(spark, data_dir))
    )


def coerce_timestamps(
    spark: SparkSession, data_dir: str, exclude: Collection[str] = ("updated_by",)
) -> DataFrame:
    """Parse source timestamps, including local formats, skipping the columns in ``exclude``."""
    return delivery_cells.parse_time_cells(
        open_delivery(spark, data_dir), exclude=exclude
    )


def coercion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that a load coerces to 0, true or null with no record in the audit."""
    return delivery_cells.count_coercion_losses(open_delivery(spark, data_dir))


def lost_limit_flags(
    spark: SparkSession, data_dir: str, inbox: str | None = None
) -> DataFrame:
    """Find fraud flags caused solely by an unparseable card limit being coerced to 0."""
    delivery = open_delivery(spark, inbox or data_dir)
    stored_cards = Dataset(spark, data_dir).cards
    return cast_decimals_to_double(
        delivery_effects.find_coerced_limit_flags(delivery, stored_cards)
    )


def delivery_changes(
    spark: SparkSession, data_dir: str, inbox: str | None = None
) -> DataFrame:
    """List the users and cards that loading the delivery would insert, delete or update."""
    dataset = Dataset(spark, data_dir)
    stored_tables = {"users": dataset.users, "cards": dataset.cards}
    return delivery_effects.delivery_changes(
        open_delivery(spark, inbox or data_dir), stored_tables
    )


def block_breaches(
    spark: SparkSession,
    data_dir: str,
    inbox: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Find cards in the delivery that sent payments after the card or its owner was blocked."""
    dataset = Dataset(spark, data_dir)
    delivery = open_delivery(spark, inbox or data_dir)
    blocks = blocked_cards(dataset.users, dataset.cards, dataset.transactions, as_of)
    return cast_decimals_to_double(
        delivery_effects.find_payments_after_block(delivery, blocks, as_of)
    )


def narrow_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the source tables with keys downcast to 32 bits, and list the invalid key values."""
    delivery = open_delivery(spark, data_dir)
    return keys.load_with_narrow_keys(delivery, get_warehouse(spark, output))


def integrity_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count violations of all 43 key constraints on the loaded tables and the rule tables."""
    dataset = Dataset(spark, data_dir)
    tables = dataset.bank_tables() | rule_tables(
        dataset.users, dataset.cards, dataset.transactions
    )
    return count_violations(tables, strict=strict)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate ids, distinguishing exact duplicates from conflicting versions."""
    return integrity.duplicate_keys(Dataset(spark, data_dir).bank_tables())


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign key values that have no matching parent row."""
    return integrity.find_orphan_keys(Dataset(spark, data_dir).bank_tables())


def quarantine_key_violations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write tables that satisfy every key constraint, and list the quarantined rows."""
    tables = Dataset(spark, data_dir).bank_tables()
    return keys.quarantine_key_violations(tables, get_warehouse(spark, output))


def load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's consecutive failures, last successful load and sudden volume drops."""
    return reliability.load_health(Dataset(spark, data_dir).read("load_audit"))
