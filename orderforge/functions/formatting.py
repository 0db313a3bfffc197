"""Display formats used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of a printed amount: sign, eight digits, separators and two decimals.
MONEY_TEXT_WIDTH = 14


def money_text(n: Column) -> Column:
    """Two decimals, thousands commas, left-padded to 14 characters.

    From 100,000,000 up in absolute value the number no longer fits and
    prints as 14 '#'. NULL stays NULL. The minus sign is kept.
    """
    return F.when(
        F.abs(n) >= F.lit(10**8), F.lit("#" * MONEY_TEXT_WIDTH)
    ).otherwise(F.lpad(F.format_number(n, 2), MONEY_TEXT_WIDTH, " "))


def title_case(c: Column) -> Column:
    """Lower-case, then upper-case each letter that starts the text or follows a
    character that is neither letter nor digit (``O'NEIL & SONS`` → ``O'Neil & Sons``).

    Spark's ``initcap`` only starts words after spaces, so the text is split
    after each such separator and every piece gets a capital first letter.
    """
    pieces = F.split(F.lower(c), r"(?<=[^\p{L}\p{N}])")
    capitalised = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
    )
    return F.when(c.isNotNull(), F.array_join(capitalised, ""))


def month_period(d: Column) -> Column:
    """A date as upper-case three-letter month, '-', two-digit year: ``JAN-17``."""
    return F.upper(F.date_format(d, "MMM-yy"))


def long_date(d: Column) -> Column:
    """A date as full month name, day without padding, comma, year: ``September 1,2017``."""
    return F.date_format(d, "MMMM d,yyyy")


def last_digits_number(ref: Column, digits: int = 10) -> Column:
    """The last ``digits`` characters of a reference as a number, NULL unless all digits."""
    tail = F.right(ref, F.lit(digits))
    return F.when(tail.rlike(r"^[0-9]+\z"), tail.try_cast("bigint"))


def invoice_label(inv_reference: Column, inv_ref_pay: Column) -> Column:
    """``base`` when there is no payment number, else ``base.pay`` with a plain number."""
    return F.when(inv_ref_pay.isNull(), inv_reference).otherwise(
        F.concat(inv_reference, F.lit("."), inv_ref_pay.cast("string"))
    )
