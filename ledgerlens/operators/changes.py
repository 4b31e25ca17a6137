"""Detect changes between a new delivery and a stored table. Applying a change is idempotent."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, expr, isnotnull, lit, row_number

from ledgerlens.functions.columns import sql_name
from ledgerlens.functions.times import timestamp_literal, timestamp_sql
from ledgerlens.policy import DEFAULT_POLICY, HIGH_BALANCE, Policy

CARD_STATE_COLUMNS = ("user_id", "limit_amount", "is_blocked")


def top_row_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top row for each non-null key, sorted by ``order_by`` descending with nulls last.

    Spark also applies the top-1 limit before the shuffle, so a hot key shuffles one row per task.
    """
    window = Window.partitionBy(key).orderBy(*map(desc_nulls_last, order_by))
    ranked = df.filter(isnotnull(key)).withColumn("_place", row_number().over(window))
    return ranked.filter("_place = 1").drop("_place")


def detect_transaction_changes(
    stored: DataFrame, incoming: DataFrame, tiebreaker: str
) -> DataFrame:
    """Return the incoming rows to upsert, with ``change`` set to ``inserted`` or ``updated``.

    Rows are deduplicated by id, keeping the latest ``received_at`` and then the highest
    ``tiebreaker``. A row updates a stored id only if it is strictly newer than all of that id's rows.
    """
    latest = top_row_per_key(incoming, "id", ["received_at", tiebreaker]).drop(
        tiebreaker
    )
    stored_versions = stored.groupBy("id").agg(F.max("received_at").alias("_stored_at"))
    change_sql = """
        CASE WHEN _known IS NULL THEN 'inserted'
             WHEN coalesce(received_at > _stored_at, received_at IS NOT NULL) THEN 'updated' END"""
    return (
        latest.join(stored_versions.withColumn("_known", lit(True)), "id", "left")
        .withColumn("change", expr(change_sql))
        .filter("change IS NOT NULL")
        .drop("_stored_at", "_known")
    )


def detect_snapshot_changes(
    stored: DataFrame, incoming: DataFrame, key: str = "id"
) -> DataFrame:
    """Return the keys that are ``added``, ``dropped`` or ``changed`` in an incoming snapshot.

    A key is changed if its distinct rows differ. The result includes its row count on each side.
    """
    combined = stored.withColumn("_new", lit(False)).unionByName(
        incoming.withColumn("_new", lit(True))
    )
    change_sql = """
        CASE WHEN sum(_before) = 0 THEN 'added' WHEN sum(_after) = 0 THEN 'dropped'
             WHEN any(_before = 0 OR _after = 0) THEN 'changed' END AS change"""
    return (
        combined.filter(isnotnull(key))
        .groupBy(*map(sql_name, stored.columns))
        .agg(expr("count_if(NOT _new) AS _before"), expr("count_if(_new) AS _after"))
        .groupBy(key)
        .agg(
            expr(change_sql),
            F.sum("_before").alias("stored_rows"),
            F.sum("_after").alias("delivered_rows"),
        )
        .filter("change IS NOT NULL")
    )


def get_card_states(
    cards: DataFrame, order_by: Sequence[str] = CARD_STATE_COLUMNS
) -> DataFrame:
    """Return one state per ``card_id``, taken from the row with the highest ``order_by`` values."""
    return top_row_per_key(cards, "id", order_by).selectExpr(
        "id AS card_id", *CARD_STATE_COLUMNS
    )


def init_scd2_history(snapshot: DataFrame, key: str, as_of: datetime) -> DataFrame:
    """Create an SCD Type 2 history with each snapshot row as an open version valid from ``as_of``."""
    state_columns = [name for name in snapshot.columns if name != key]
    validity_exprs = [
        f"{timestamp_sql(as_of)} AS valid_from",
        "cast(NULL AS timestamp_ntz) AS valid_to",
    ]
    return snapshot.selectExpr(key, *validity_exprs, *state_columns)


def merge_scd2_snapshot(
    history: DataFrame, snapshot: DataFrame, key: str, as_of: datetime
) -> DataFrame:
    """Merge a full snapshot (one row per key) taken at ``as_of`` into an SCD Type 2 history.

    The current version is closed if its key was deleted or its state changed. A new key or changed
    state opens a new version. State comparison is null-safe.
    """
    state_sql = ", ".join(name for name in snapshot.columns if name != key)
    current = history.filter("valid_to IS NULL")
    joined = current.selectExpr(
        key, "valid_from AS since", f"struct({state_sql}) AS old"
    ).join(snapshot.selectExpr(key, f"struct({state_sql}) AS new"), key, "full")
    as_of_sql = timestamp_sql(as_of)
    versions_sql = f"""
        stack(2, since, if(old <=> new, NULL, {as_of_sql}), old, {as_of_sql}, NULL, if(old <=> new, NULL, new))
        AS (valid_from, valid_to, state)"""
    updated = joined.selectExpr(key, versions_sql).filter("state IS NOT NULL")
    closed = history.filter("valid_to IS NOT NULL")
    return closed.unionByName(updated.select(key, "valid_from", "valid_to", "state.*"))


def get_vip_user_ids(users: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return each ``user_id`` with at least one row above the high-balance threshold."""
    high_balance_users = users.filter(
        f"id IS NOT NULL AND total_balance > {policy.high_balance}"
    )
    return high_balance_users.selectExpr("id AS user_id").distinct()


def build_initial_vip_register(eligible_users: DataFrame, as_of: datetime) -> DataFrame:
    """Build the initial VIP register from the users who are eligible at ``as_of``."""
    return eligible_users.withColumns(
        {
            "assigned_at": timestamp_literal(as_of),
            "revoked_at": lit(None).cast("timestamp_ntz"),
            "reason": lit(HIGH_BALANCE),
            "outcome": lit("kept"),
        }
    )


def merge_vips(
    register: DataFrame, eligible_users: DataFrame, as_of: datetime
) -> DataFrame:
    """Grant and revoke VIP status at ``as_of``, always preserving the original ``assigned_at``."""
    as_of_sql = timestamp_sql(as_of)
    merged = register.join(
        eligible_users.withColumn("qualifies", lit(True)), "user_id", "full"
    )
    return merged.selectExpr(
        "user_id",
        f"coalesce(assigned_at, {as_of_sql}) AS assigned_at",
        f"if(qualifies, NULL, coalesce(revoked_at, {as_of_sql})) AS revoked_at",
        f"'{HIGH_BALANCE}' AS reason",
    ).selectExpr(
        "*",
        f"""CASE WHEN revoked_at IS NOT NULL THEN 'revoked'
                 WHEN assigned_at = {as_of_sql} THEN 'added' ELSE 'kept' END AS outcome""",
    )
