"""Fixed schemas of the raw extract and of the four normalised tables.

Nothing is ever inferred from the data: the extract is read with
``STAGING_SCHEMA`` and written tables are projected onto the table schemas.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Order-key width of the published data: "PO" plus ten digits.
DEFAULT_REF_WIDTH = 12

# The seventeen text columns of the extract, in their fixed order. The order is
# also the tie-break order used when lines are numbered within an order.
STAGING_TEXT_COLUMNS = [
    "order_ref",
    "order_date",
    "supplier_name",
    "supp_contact_name",
    "supp_address",
    "supp_contact_number",
    "supp_email",
    "order_total_amount",
    "order_description",
    "order_status",
    "order_line_amount",
    "invoice_reference",
    "invoice_date",
    "invoice_status",
    "invoice_hold_reason",
    "invoice_amount",
    "invoice_description",
]

STAGING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in STAGING_TEXT_COLUMNS]
    + [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

MONEY = T.DecimalType(10, 0)

SUPPLIERS_SCHEMA = T.StructType(
    [
        T.StructField("supplier_id", T.LongType(), True),
        T.StructField("supplier_name", T.StringType(), True),
        T.StructField("contact_name", T.StringType(), True),
        T.StructField("address", T.StringType(), True),
        T.StructField("contact_number", T.StringType(), True),
        T.StructField("email", T.StringType(), True),
        T.StructField("created_date", T.TimestampType(), True),
        T.StructField("created_by", T.StringType(), True),
    ]
)

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_ref", T.StringType(), True),
        T.StructField("supplier_id", T.LongType(), True),
        T.StructField("order_date", T.DateType(), True),
        T.StructField("total_amount", MONEY, True),
        T.StructField("ord_description", T.StringType(), True),
        T.StructField("ord_status", T.StringType(), True),
        T.StructField("created_date", T.TimestampType(), True),
        T.StructField("created_by", T.StringType(), True),
    ]
)

ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("ord_line_seq", T.IntegerType(), True),
        T.StructField("order_ref", T.StringType(), True),
        T.StructField("order_ref_line_id", T.IntegerType(), True),
        T.StructField("line_description", T.StringType(), True),
        T.StructField("line_status", T.StringType(), True),
        T.StructField("line_amount", MONEY, True),
        T.StructField("inv_seq", T.IntegerType(), True),
        T.StructField("inv_reference", T.StringType(), True),
        T.StructField("created_date", T.TimestampType(), True),
        T.StructField("created_by", T.StringType(), True),
    ]
)

INVOICES_SCHEMA = T.StructType(
    [
        T.StructField("inv_seq", T.IntegerType(), True),
        T.StructField("inv_reference", T.StringType(), True),
        T.StructField("inv_ref_pay", T.IntegerType(), True),
        T.StructField("inv_date", T.DateType(), True),
        T.StructField("inv_status", T.StringType(), True),
        T.StructField("inv_hold_reason", T.StringType(), True),
        T.StructField("inv_amount", MONEY, True),
        T.StructField("inv_description", T.StringType(), True),
        T.StructField("inv_created_date", T.TimestampType(), True),
        T.StructField("inv_created_by", T.StringType(), True),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("order_ref", T.StringType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("column_name", T.StringType(), True),
        T.StructField("raw_value", T.StringType(), True),
    ]
)

TABLE_SCHEMAS = {
    "suppliers": SUPPLIERS_SCHEMA,
    "orders": ORDERS_SCHEMA,
    "order_lines": ORDER_LINES_SCHEMA,
    "invoices": INVOICES_SCHEMA,
}

# Declared column limits of the normalised schema, widened for 12-character
# order keys: bytes for text columns, decimal digits for numeric columns.
DEFAULT_LIMITS = {
    "suppliers": [
        ("supplier_id", 18),
        ("supplier_name", 50),
        ("contact_name", 50),
        ("address", 200),
        ("contact_number", 50),
        ("email", 50),
        ("created_by", 10),
    ],
    "orders": [
        ("order_ref", 12),
        ("supplier_id", 18),
        ("total_amount", 10),
        ("ord_description", 200),
        ("ord_status", 10),
        ("created_by", 10),
    ],
    "order_lines": [
        ("ord_line_seq", 5),
        ("order_ref", 12),
        ("order_ref_line_id", 2),
        ("line_description", 200),
        ("line_status", 10),
        ("line_amount", 10),
        ("inv_seq", 5),
        ("inv_reference", 16),
        ("created_by", 10),
    ],
    "invoices": [
        ("inv_seq", 5),
        ("inv_reference", 16),
        ("inv_ref_pay", 3),
        ("inv_status", 10),
        ("inv_hold_reason", 100),
        ("inv_amount", 10),
        ("inv_description", 200),
        ("inv_created_by", 10),
    ],
}


def limits_for_width(ref_width: int) -> dict[str, list[tuple[str, int]]]:
    """Column limits with the key columns sized for an order key of ``ref_width``."""
    key_cols = {"order_ref": ref_width, "inv_reference": ref_width + 4}
    return {
        table: [(c, key_cols.get(c, n)) for c, n in cols]
        for table, cols in DEFAULT_LIMITS.items()
    }
