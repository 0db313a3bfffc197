"""Repairs and conversions of the extract's text values."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderforge.schemas import MONEY

# Three-letter English month abbreviations and their month numbers.
MONTH_ABBREVIATIONS = {
    "JAN": 1, "FEB": 2, "MAR": 3, "APR": 4, "MAY": 5, "JUN": 6,
    "JUL": 7, "AUG": 8, "SEP": 9, "OCT": 10, "NOV": 11, "DEC": 12,
}


def amount_text(c: Column) -> Column:
    """Upper-case, drop commas and repair letter typos: S is 5, O is 0, I is 1."""
    return F.translate(F.upper(c), "SOI,", "501")


def amount_from_text(t: Column) -> tuple[Column, Column]:
    """Convert already-cleaned amount text (see ``amount_text``) to (value, ok).

    The text must be an optional minus, digits, and optionally a point and
    digits; it is rounded to a whole number, halves away from zero, and must
    stay below 10^10 in absolute value. NULL or empty text gives (NULL, true);
    anything else that fails gives (NULL, false). Rounding looks only at the
    first decimal, so the further ones are cut off before the conversion.
    """
    number = F.regexp_extract(t, r"^(-?[0-9]+(?:\.[0-9])?)[0-9]*\z", 1)
    value = number.try_cast("decimal(38,1)").try_cast(MONEY)
    return value, is_readable(t, value)


def is_readable(text: Column, value: Column) -> Column:
    """False only where a text that is not empty gave no value."""
    return text.isNull() | (text == "") | value.isNotNull()


def amount_parts(c: Column) -> tuple[Column, Column]:
    """Clean and convert an amount text to (value, ok); see ``amount_from_text``."""
    return amount_from_text(amount_text(c))


def clean_amount(c: Column) -> Column:
    """The whole-number value of an amount text; NULL when it cannot be converted."""
    return amount_parts(c)[0]


# Full English month names, January first.
MONTH_NAMES = """JANUARY FEBRUARY MARCH APRIL MAY JUNE JULY AUGUST SEPTEMBER OCTOBER NOVEMBER DECEMBER""".split()

# What each part of a date format matches.
DATE_FORMAT_PARTS = {
    "YYYY": "([0-9]{4})",
    "YY": "([0-9]{2})",
    "MONTH": f"({'|'.join(MONTH_NAMES)})",
    "MON": f"({'|'.join(MONTH_ABBREVIATIONS)})",
    "MM": "([0-9]{1,2})",
    "DD": "([0-9]{1,2})",
}


def date_in_format(text: Column, date_format: str) -> Column:
    """The date of a text in a format such as ``DD-MON-YY`` or ``YYYY-MM-DD``, else NULL.

    A format holds one day (``DD``), one month (``MM``, ``MON`` or ``MONTH``), one year (``YYYY``, or
    ``YY`` for 20YY) and any signs between them. Outer spaces and case do not matter.
    """
    parts = re.findall("|".join(DATE_FORMAT_PARTS) + "|[^A-Za-z0-9]+", date_format)
    fields = [p for p in parts if p in DATE_FORMAT_PARTS]
    if "".join(parts) != date_format or sorted(f[0] for f in fields) != ["D", "M", "Y"]:
        raise ValueError(f"not a date format: {date_format!r}")
    pattern = "(?i)^" + "".join(DATE_FORMAT_PARTS.get(p) or re.escape(p) for p in parts) + r"\z"
    found = {f[0]: F.regexp_extract(F.trim(text), pattern, i) for i, f in enumerate(fields, 1)}
    month, year = found["M"], found["Y"]
    if "MM" not in fields:
        numbers = F.create_map(*[x for k, v in MONTH_ABBREVIATIONS.items() for x in (F.lit(k), F.lit(str(v)))])
        month = F.try_element_at(numbers, F.upper(F.substring(month, 1, 3)))
    if "YY" in fields:
        year = F.concat(F.lit("20"), year)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(found["D"], 2, "0"))
    return F.when(F.trim(text).rlike(pattern), F.try_to_date(iso, "yyyy-MM-dd"))


DATE_PATTERN = r"^[0-9]{1,2}-([A-Za-z]{3}|[0-9]{1,2})-[0-9]{4}\z"


def date_from_trimmed(t: Column) -> tuple[Column, Column]:
    """Parse trimmed date text to (date, ok); see ``date_parts``."""
    day, year = F.substring_index(t, "-", 1), F.substring(t, -4, 4)
    mon = F.substring_index(F.substring_index(t, "-", 2), "-", -1)
    # An abbreviation's place among all of them, four characters each, tells its month; other letters give month 0.
    place = F.instr(F.lit(" ".join(MONTH_ABBREVIATIONS)), F.upper(mon))
    month = F.when(F.length(mon) == 3, F.shiftright(place + 3, 2).cast("string")).otherwise(mon)
    iso = F.concat(year, F.lit("-"), month, F.lit("-"), day)
    parsed = F.when(t.rlike(DATE_PATTERN), iso.try_cast("date"))
    return parsed, is_readable(t, parsed)


def date_parts(c: Column) -> tuple[Column, Column]:
    """Parse a ``DD-MON-YYYY`` or ``DD-MM-YYYY`` text to (date, ok).

    Surrounding spaces are trimmed. The day has one or two digits, the year
    four, and the month is a three-letter English abbreviation in any case or
    one or two digits. The date must exist. NULL or empty gives (NULL, true);
    any other text that fails gives (NULL, false). Never raises.
    """
    return date_from_trimmed(F.trim(c))


def clean_date(c: Column) -> Column:
    """The parsed date of a text, NULL when it is not one of the two formats."""
    return date_parts(c)[0]


def order_key(ref: Column, ref_width: int) -> Column:
    """The first ``ref_width`` characters of a reference (the whole text if shorter)."""
    return F.substring(ref, 1, ref_width)


def line_remainder(ref: Column, key: Column) -> Column:
    """A line reference with every occurrence of its order key followed by '-' removed."""
    return F.replace(ref, F.concat(key, F.lit("-")), F.lit(""))


def line_id(ref: Column, key: Column) -> Column:
    """The numeric line id after ``key-``: an int for one to nine digits, else NULL."""
    rest = line_remainder(ref, key)
    return F.when(rest.rlike(r"^[0-9]{1,9}\z"), rest.try_cast("int"))


def invoice_base(ref: Column, ref_width: int) -> Column:
    """The invoice base: the first ``ref_width + 4`` characters of an invoice reference."""
    return F.substring(ref, 1, ref_width + 4)


def payment_parts(ref: Column, ref_width: int) -> tuple[Column, Column]:
    """The payment number of an instalment label as (number, ok).

    A reference longer than its base loses every ``base.``; an empty rest has
    no payment, one to three digits give the payment (leading zeros dropped),
    anything else fails. A reference no longer than its base has no payment.
    """
    base = invoice_base(ref, ref_width)
    rest = F.replace(ref, F.concat(base, F.lit(".")), F.lit(""))
    longer = F.length(ref) > ref_width + 4
    digits = rest.rlike(r"^[0-9]{1,3}\z")
    pay = F.when(longer & digits, rest.try_cast("int"))
    ok = ref.isNull() | ~longer | (rest == "") | digits
    return pay, ok


def clean_phone(c: Column) -> Column:
    """Upper-case, turn O, S, I into 0, 5, 1 and drop spaces and dots; commas stay."""
    return F.translate(F.upper(c), "OSI .", "051")


def format_phone(num: Column, repeat_fourth_digit: bool = True) -> Column:
    """Display one phone number: 7 characters as ``ddd-dddd``, 8 as ``dddd-ddddd``.

    Eight-digit numbers repeat their fourth digit after the hyphen, as the
    original report prints them; ``repeat_fourth_digit=False`` gives
    ``dddd-dddd`` instead. Any other length, or NULL, gives one space.
    """
    n = F.length(num)
    eight_tail = F.substring(num, 4, 5) if repeat_fourth_digit else F.substring(num, 5, 4)
    return (
        F.when(n == 7, F.concat(F.substring(num, 1, 3), F.lit("-"), F.substring(num, 4, 4)))
        .when(n == 8, F.concat(F.substring(num, 1, 4), F.lit("-"), eight_tail))
        .otherwise(F.lit(" "))
    )


def contact_parts(c: Column, repeat_fourth_digit: bool = True) -> tuple[Column, Column]:
    """Split cleaned phone text at its first comma into two display numbers.

    Without a comma the second number is absent. Further commas are dropped,
    gluing a third number onto the second.
    """
    pieces = F.split(c, ",", 2)
    first = F.get(pieces, 0)
    second = F.replace(F.get(pieces, 1), F.lit(","), F.lit(""))
    return (
        format_phone(first, repeat_fourth_digit),
        format_phone(second, repeat_fourth_digit),
    )
