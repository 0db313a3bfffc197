"""Row-level cleansing of the extract: classification, amounts, dates, refs, phones.

Each job keeps one output row per input row and adds typed columns next to the
raw text, with a ``<col>_ok`` flag that is false only when the cleaned text is
non-empty yet fails to convert, so rejects can be counted and filtered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderforge.functions import cleaning as C
from orderforge.schemas import DEFAULT_REF_WIDTH

HEADER = "header"
LINE = "line"
AMOUNT_COLUMNS = ["order_total_amount", "order_line_amount", "invoice_amount"]
DATE_COLUMNS = ["order_date", "invoice_date"]


def with_record_type(df: DataFrame, ref_width: int = DEFAULT_REF_WIDTH) -> DataFrame:
    """Add record_type, order_key and line_id to extract rows.

    A row without a line amount is a header, even a line that lost its amount.
    """
    is_line = F.col("order_line_amount").isNotNull()
    key = C.order_key(F.col("order_ref"), ref_width)
    return (
        df.withColumn("record_type", F.when(is_line, F.lit(LINE)).otherwise(F.lit(HEADER)))
        .withColumn("order_key", key)
        .withColumn("line_id", F.when(is_line, C.line_id(F.col("order_ref"), F.col("order_key"))))
    )


def classify_records(staging: DataFrame, ref_width: int = DEFAULT_REF_WIDTH) -> DataFrame:
    """Tag each extract row as header or line with its order key and numeric line id."""
    return with_record_type(
        staging.select("order_ref", "order_line_amount", "batch_id"), ref_width
    ).select("order_ref", "order_line_amount", "batch_id", "record_type", "order_key", "line_id")


def with_amounts(df: DataFrame, columns: list[str] = AMOUNT_COLUMNS) -> DataFrame:
    """Add ``<col>_num`` and ``<col>_ok`` for each amount column.

    The cleaned text is projected first and the flags last, so no repair or conversion is
    repeated. That also keeps the code that Spark generates small enough to be compiled.
    """
    for c in columns:
        df = df.withColumn(f"__{c}_text", C.amount_text(F.col(c)))
    df = df.withColumns({f"{c}_num": C.amount_from_text(F.col(f"__{c}_text"))[0] for c in columns})
    df = df.withColumns({f"{c}_ok": C.is_readable(F.col(f"__{c}_text"), F.col(f"{c}_num")) for c in columns})
    return df.drop(*[f"__{c}_text" for c in columns])


def clean_amounts(staging: DataFrame, columns: list[str] = AMOUNT_COLUMNS) -> DataFrame:
    """Convert the money columns to whole numbers with a reject flag per column."""
    out = with_amounts(staging.select("order_ref", "batch_id", *columns), columns)
    return out.select(
        "order_ref", "batch_id", *[x for c in columns for x in (c, f"{c}_num", f"{c}_ok")]
    )


def with_dates(df: DataFrame, columns: list[str] = DATE_COLUMNS, formats: Sequence[str] = ()) -> DataFrame:
    """Add ``<col>_parsed`` and ``<col>_ok`` for each date column.

    Dates that the two standard formats reject are read with the further ``formats``, tried in order; they stay flagged.
    """
    for c in columns:
        df = df.withColumn(f"__{c}_trim", F.trim(F.col(c)))
    df = df.withColumns({f"{c}_parsed": C.date_from_trimmed(F.col(f"__{c}_trim"))[0] for c in columns})
    df = df.withColumns({f"{c}_ok": C.is_readable(F.col(f"__{c}_trim"), F.col(f"{c}_parsed")) for c in columns})
    if formats:
        # Array functions keep the formats out of the code that Spark generates, which would be too long to be compiled.
        texts = {c: F.when(~F.col(f"{c}_ok"), F.array(c)) for c in columns}
        found = {c: F.transform(t, lambda text: F.coalesce(*[C.date_in_format(text, f) for f in formats])) for c, t in texts.items()}
        df = df.withColumns({f"{c}_parsed": F.coalesce(f"{c}_parsed", F.get(found[c], F.lit(0))) for c in columns})
    return df.drop(*[f"__{c}_trim" for c in columns])


def clean_dates(staging: DataFrame, columns: list[str] = DATE_COLUMNS, formats: Sequence[str] = ()) -> DataFrame:
    """Parse the date columns from ``DD-MON-YYYY`` or ``DD-MM-YYYY``, flagging the rest; see ``with_dates`` for ``formats``."""
    out = with_dates(staging.select("order_ref", "batch_id", *columns), columns, formats)
    return out.select(
        "order_ref", "batch_id", *[x for c in columns for x in (c, f"{c}_parsed", f"{c}_ok")]
    )


def recover_rejected_dates(staging: DataFrame, formats: list[str], columns: list[str] = DATE_COLUMNS) -> DataFrame:
    """Read the dates that ``clean_dates`` rejects with further formats, tried in order.

    Returns one row per rejected value with its text, the recovered date and the format that
    fits; both are NULL if none does. See ``cleaning.date_in_format`` for how formats are spelled.
    """
    rejected = [F.when(~F.col(f"{c}_ok"), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text"))) for c in columns]
    values = (
        clean_dates(staging, columns)
        .select("order_ref", "batch_id", F.explode(F.array(*rejected)).alias("value"))
        .where("value is not null")
        .select("order_ref", "batch_id", "value.*")
    )
    dates = [C.date_in_format(F.col("raw_text"), f) for f in formats]
    fitting = [F.when(d.isNotNull(), F.lit(f)) for d, f in zip(dates, formats)]
    return values.select(
        "*",
        F.coalesce(*dates, F.lit(None).cast("date")).alias("recovered_date"),
        F.coalesce(*fitting, F.lit(None).cast("string")).alias("format"),
    )


def with_invoice_parts(df: DataFrame, ref_width: int = DEFAULT_REF_WIDTH) -> DataFrame:
    """Add inv_base, inv_ref_pay and pay_ok from invoice_reference."""
    ref = F.col("invoice_reference")
    pay, ok = C.payment_parts(ref, ref_width)
    return (
        df.withColumn("inv_base", C.invoice_base(ref, ref_width))
        .withColumn("inv_ref_pay", pay)
        .withColumn("pay_ok", ok)
    )


def split_invoice_refs(staging: DataFrame, ref_width: int = DEFAULT_REF_WIDTH) -> DataFrame:
    """Split each non-NULL invoice reference into its base and payment number."""
    rows = staging.select("invoice_reference", "batch_id").where(F.col("invoice_reference").isNotNull())
    return with_invoice_parts(rows, ref_width).select(
        "invoice_reference", "batch_id", "inv_base", "inv_ref_pay", "pay_ok"
    )


def clean_phones(staging: DataFrame) -> DataFrame:
    """Repair phone text: upper-case, letter typos to digits, spaces and dots removed."""
    return staging.select(
        "order_ref",
        "batch_id",
        "supp_contact_number",
        C.clean_phone(F.col("supp_contact_number")).alias("contact_number"),
    )


def split_contacts(suppliers: DataFrame, repeat_fourth_digit: bool = True) -> DataFrame:
    """Split each supplier's cleaned phone text into two display numbers."""
    first, second = C.contact_parts(F.col("contact_number"), repeat_fourth_digit)
    return suppliers.select(
        "supplier_id", "contact_number", first.alias("contact_1"), second.alias("contact_2")
    )


def typed_staging(staging: DataFrame, ref_width: int = DEFAULT_REF_WIDTH, date_formats: Sequence[str] = ()) -> DataFrame:
    """Every extract row with its classification and all converted values; see ``with_dates`` for ``date_formats``."""
    rows = with_amounts(with_record_type(staging, ref_width))
    return with_invoice_parts(with_dates(rows, formats=date_formats), ref_width)
