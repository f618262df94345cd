"""Column roles of the transaction and case tables.

Operators take column names as parameters; these are the defaults for the
bank feed layout.
"""

from __future__ import annotations

KEY = "correlative_no"
SEQ = "rt_frd_jump_key"
FLAG = "fraud_ind"
LABEL = "label"
AMOUNT = "trx_total_amt"
TRX_DATE = "trx_date"
TRX_HOUR = "trx_hour"
TRX_DT = "trx_dt"
CASE_ID = "case_id"
OUTCOME = "result_type_cd"
CLOSING_DATE = "closing_date"

# The seven parties a transaction links; counted per value, never used raw.
ENTITIES = (
    "customer_no",
    "account_no",
    "destination_account_no",
    "device_hash_no",
    "connection_ip_no",
    "phone_cell_no",
    "email_line",
)

# Identifier-like columns: unique or near-unique per row, never features.
ID_LIKE = ("session_id", "session_id_ecm", "cookie_text", "imei_no", "case_id", "rt_frd_jump_key")

# Text timestamps of the transaction feed.
TEXT_TIMESTAMPS = (
    "trx_dt",
    "account_opening_date",
    "customer_bonding_date",
    "dst_acc_op_date",
    "last_movement_account_date",
)

# yyyyMMdd integer dates of each table.
TRX_INT_DATES = ("trx_date", "transaction_dt", "birth_date")
CASE_INT_DATES = ("trx_date", "reception_date", "investigation_date")

# Columns filled only after an investigation; kept out of the labelled table.
POST_INVESTIGATION = (
    "fraud_ind",
    "result_type_cd",
    "subtype_result_cd",
    "analyst_id",
    "case_status",
    "closing_date",
    "closing_hour",
)

# Categorical columns allowed to be target encoded when their cardinality is
# too high for one-hot encoding.
TARGET_ENCODING_ALLOWED = (
    "city_or_location_name",
    "ip_country_cd",
    "currency_cd",
    "trx_origin_cd",
    "os_name",
    "customer_segment_name",
    "destination_entity_name",
)

# Secondary date columns described relative to the transaction date.
SECONDARY_DATES = (
    "transaction_dt",
    "birth_date",
    "audit_dt",
    "account_opening_date",
    "customer_bonding_date",
    "dst_acc_op_date",
    "last_movement_account_date",
    "reception_date",
    "investigation_date",
)

CASE_SUFFIX = "_ecm"

SPLITS = ("train", "validation", "test")
