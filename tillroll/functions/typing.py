"""Lenient typing of raw order and catalog text.

Raw values come from hand-typed tills and CSV drops.  A value that cannot be
typed becomes NULL instead of failing the job, whatever the session's ANSI
setting, so one bad line never stops a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Invoice time layout: month first, 24-hour clock, minutes always two digits.
INVOICE_TIME_FORMAT = "M/d/yyyy H:mm"
#: The same layout as a pattern, used to reject dates with seconds or no time.
INVOICE_TIME_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$"

# A decimal number: optional sign, digits, at most one decimal point.
_DECIMAL = r"[+-]?(?:\d+\.?\d*|\.\d+)"
_DECIMAL_TEXT = rf"^\s*({_DECIMAL})\s*$"
_INTEGER_PART = r"^\s*([+-]?\d*)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_quantity(c: Column | str) -> Column:
    """Text to a 32-bit integer; decimals are truncated toward zero.

    ``'6.0'`` gives 6 and ``'-2.5'`` gives -2.  Text that is not a number,
    or is out of the 32-bit range, gives NULL.  Plain integers take the
    cheap cast; only the rest go through the pattern.
    """
    text = _col(c).cast("string")
    whole = F.regexp_extract(text, _INTEGER_PART, 1)
    digits = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    slow = F.when(text.rlike(_DECIMAL_TEXT), digits.try_cast("int"))
    # The integer cast accepts exactly optional-sign digits with outer white
    # space, a subset of the pattern, so trying it first changes no result.
    return F.coalesce(text.try_cast("int"), slow).cast("int")


def parse_price(c: Column | str) -> Column:
    """Text to a double when it is a plain decimal number, else NULL.

    Surrounding white space is ignored; ``'1,25'``, ``'n/a'`` or exponents
    give NULL.
    """
    text = _col(c).cast("string")
    number = F.regexp_extract(text, _DECIMAL_TEXT, 1)
    return F.when(number != "", number.try_cast("double")).cast("double")


def parse_invoice_time(c: Column | str) -> Column:
    """``M/d/yyyy H:mm`` text to a timestamp in the session zone.

    Impossible dates (``2/30/2023``), date-only text, seconds and free text
    give NULL.
    """
    text = _col(c).cast("string")
    return F.when(
        text.rlike(INVOICE_TIME_PATTERN),
        F.try_to_timestamp(text, F.lit(INVOICE_TIME_FORMAT)),
    ).cast("timestamp")


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs stay."""
    return F.trim(_col(c).cast("string"))


def is_credit(invoice_no: Column | str = "InvoiceNo") -> Column:
    """Credit notes carry an invoice number starting with ``C``."""
    return _col(invoice_no).startswith("C")


def is_sale(invoice_no: Column | str = "InvoiceNo") -> Column:
    """A sale is any invoice that is not a credit note."""
    return ~_col(invoice_no).startswith("C")


def calendar_year(ts: Column | str = "InvoiceDate") -> Column:
    return F.year(_col(ts)).cast("int")


def calendar_month(ts: Column | str = "InvoiceDate") -> Column:
    return F.month(_col(ts)).cast("int")
