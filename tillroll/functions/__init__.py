"""Column expressions: lenient typing of raw text and small predicates.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never call Python per row.
"""

from tillroll.functions.typing import (
    INVOICE_TIME_FORMAT,
    calendar_month,
    calendar_year,
    is_credit,
    is_sale,
    parse_invoice_time,
    parse_price,
    parse_quantity,
    trim_spaces,
)
