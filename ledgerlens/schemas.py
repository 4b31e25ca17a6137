"""Schemas of the bank's tables, as DDL strings.

Monetary amounts are decimals, so sums do not depend on partitioning. Timestamps have no time zone,
so results do not depend on the session time zone.
"""

MONEY_TYPE = "decimal(20,2)"
TIMESTAMP_TYPE = "timestamp_ntz"

USERS = f"""
    id bigint, name string, email string, phone_number string, total_balance {MONEY_TYPE},
    is_vip boolean, created_at {TIMESTAMP_TYPE}"""
CARDS = f"""
    id bigint, user_id bigint, balance {MONEY_TYPE}, limit_amount {MONEY_TYPE}, is_blocked boolean,
    card_type string, created_at {TIMESTAMP_TYPE}"""
TRANSACTIONS = f"""
    id bigint, from_card_id bigint, to_card_id bigint, amount {MONEY_TYPE}, status string,
    created_at {TIMESTAMP_TYPE}, transaction_type string, received_at {TIMESTAMP_TYPE}"""
SCHEDULED_PAYMENTS = (
    f"id bigint, card_id bigint, amount {MONEY_TYPE}, payment_date {TIMESTAMP_TYPE}"
)
LOGS = f"id bigint, transaction_id bigint, message string, created_at {TIMESTAMP_TYPE}"
REPORTS = f"""
    id bigint, report_date {TIMESTAMP_TYPE}, total_transactions bigint, flagged_transactions bigint,
    total_amount {MONEY_TYPE}"""

BANK_TABLES = {
    "users": USERS,
    "cards": CARDS,
    "transactions": TRANSACTIONS,
    "scheduled_payments": SCHEDULED_PAYMENTS,
    "logs": LOGS,
    "reports": REPORTS,
}

AUDIT_TABLE = "retrieveinfo"
LOAD_AUDIT = f"""
    retrieve_id bigint, source_file string, retrieved_at {TIMESTAMP_TYPE}, total_rows bigint,
    processed_rows bigint, errors int, notes string"""
FRAUD_REVIEWS = f"transaction_id bigint, is_fraud boolean, reviewed_at {TIMESTAMP_TYPE}"

SOURCE_MANIFEST = "entry_no bigint, entry_key string, entry_json string"
SOURCE_FILES = "file_name string, header_text string"
SOURCE_RECORDS = "record_no bigint, file_name string, record_text string"
