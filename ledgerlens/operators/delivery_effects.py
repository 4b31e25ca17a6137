"""Dry-run reports on how loading a delivery would affect the bank's tables and rules.

Sources that a strict load would reject have no effect and produce no rows.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import StructType

from ledgerlens.functions.cells import to_money
from ledgerlens.functions.columns import (
    conform_to_schema,
    create_small_dataframe,
    union_all,
)
from ledgerlens.functions.signals import has_status
from ledgerlens.functions.times import timestamp_sql
from ledgerlens.operators import cleaning
from ledgerlens.operators.accounts import get_sender_limits
from ledgerlens.operators.changes import detect_snapshot_changes
from ledgerlens.operators.delivery_shape import get_loadable_sources
from ledgerlens.operators.joins import skew_aware_join
from ledgerlens.policy import DEFAULT_POLICY, Policy
from ledgerlens.schemas import BANK_TABLES
from ledgerlens.sources.delivery import Delivery

_CHANGES_SCHEMA = "table_name string, id bigint, change string, stored_rows bigint, delivered_rows bigint"


def parse_balances(delivery: Delivery, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Parse all balances (null if invalid), flagging high-balance users and overdrawn cards."""
    raw_tables = _read_raw_tables(delivery, "users", "cards")

    def parse_table_balances(table_name: str, column: str, rule_sql: str) -> DataFrame:
        raw = raw_tables[table_name].selectExpr(
            "record_no",
            f"'{table_name}' AS table_name",
            "id",
            f"{column} AS raw_value",
            f"{column} AS balance",
        )
        parsed = cleaning.coerce_numeric_null(cleaning.coerce_keys(raw), ["balance"])
        return parsed.selectExpr("*", f"({rule_sql}) IS TRUE AS meets_rule")

    user_balances = parse_table_balances(
        "users", "total_balance", f"balance > {policy.high_balance}"
    )
    return user_balances.union(parse_table_balances("cards", "balance", "balance < 0"))


def find_coerced_limit_flags(delivery: Delivery, known_cards: DataFrame) -> DataFrame:
    """Find card records whose unparseable limit is coerced to 0, and count the resulting fraud flags.

    ``still_flagged`` counts the flags that would remain under the card's limit in ``known_cards``.
    """
    raw_tables = _read_raw_tables(delivery, "cards", "transactions")
    invalid_limits = (
        cleaning.coerce_keys(raw_tables["cards"], ["id"])
        .filter(to_money(col("limit_amount")).isNull())
        .selectExpr("record_no", "id AS card_id", "limit_amount AS raw_limit")
    )
    transactions = raw_tables["transactions"].select("from_card_id", "amount")
    transactions = cleaning.coerce_numeric_zero(cleaning.coerce_keys(transactions))
    flag_stats = (
        skew_aware_join(
            transactions, get_sender_limits(known_cards), "from_card_id", "left"
        )
        .groupBy(col("from_card_id").alias("card_id"))
        .agg(
            expr("count_if(amount > 0) AS flagged_transactions"),
            expr("sum(greatest(amount, 0)) AS flagged_amount"),
            F.min("limit_amount").alias("known_limit"),
            expr(
                "sum(int(amount > limit_amount)) FILTER (WHERE amount > 0) AS still_flagged"
            ),
        )
    )
    return skew_aware_join(
        invalid_limits, flag_stats.filter("flagged_transactions > 0"), "card_id"
    )


def delivery_changes(
    delivery: Delivery, stored_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ids that a load would add, drop or change in the stored tables."""
    table_changes = [create_small_dataframe(delivery.spark, [], _CHANGES_SCHEMA)]
    for source in get_loadable_sources(delivery, *stored_tables):
        incoming = conform_to_schema(
            cleaning.clean_source(delivery, source), BANK_TABLES[source.table]
        )
        changes = detect_snapshot_changes(stored_tables[source.table], incoming)
        table_changes.append(changes.withColumn("table_name", lit(source.table)))
    return union_all(table_changes)


def find_payments_after_block(
    delivery: Delivery, blocked_cards: DataFrame, blocked_at: datetime
) -> DataFrame:
    """Return the ``blocked_cards`` rows that have payments after ``blocked_at``, with totals.

    A payment is a successful transaction with a positive amount. Duplicates are counted once.
    """
    transactions = cleaning.coerce_keys(
        _read_raw_tables(delivery, "transactions")["transactions"]
    )
    payments = (
        cleaning.coerce_timestamps(cleaning.coerce_numeric_zero(transactions))
        .filter(has_status("success"))
        .filter(f"amount > 0 AND created_at > {timestamp_sql(blocked_at)}")
        .selectExpr("id", "from_card_id AS card_id", "amount", "created_at")
        .distinct()
    )
    totals = payments.groupBy("card_id").agg(
        count("*").alias("payment_count"),
        F.sum("amount").alias("sent_amount"),
        F.min("created_at").alias("first_sent_at"),
        F.max("created_at").alias("last_sent_at"),
    )
    return blocked_cards.join(totals, "card_id")


def _read_raw_tables(delivery: Delivery, *table_names: str) -> dict[str, DataFrame]:
    """Read delivered bank tables as string columns plus ``record_no``. Unloadable tables are empty."""
    loadable_sources = {
        source.table: source for source in get_loadable_sources(delivery, *table_names)
    }

    def read_raw_table(table_name: str) -> DataFrame:
        columns = StructType.fromDDL(BANK_TABLES[table_name]).names
        schema = ", ".join(
            ["record_no bigint", *(f"{name} string" for name in columns)]
        )
        if table_name not in loadable_sources:
            return create_small_dataframe(delivery.spark, [], schema)
        source = loadable_sources[table_name]
        raw = cleaning.parse_records(delivery.records(source), delivery.header(source))
        renamed = cleaning.normalize_column_names(raw, source)
        return conform_to_schema(
            renamed.withColumn("record_no", col(cleaning.RECORD_NO)), schema
        )

    return {table_name: read_raw_table(table_name) for table_name in table_names}
