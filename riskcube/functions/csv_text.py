"""Column expressions for parsing individual CSV lines.

Spark's CSV reader binds columns by position, uses one schema for all files, and silently repairs
malformed quoting. These expressions allow a different layout per file and expose malformed lines.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskcube.functions.sql import quoted, text

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
CARRIAGE_RETURN = "\r"

# A field either contains no double quotes or is fully quoted, with inner quotes escaped by doubling.
_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_BARE_CONTENT = '[^",]*+'
_FIELD = f'(?:"{_QUOTED_CONTENT}"|{_BARE_CONTENT})'
VALID_CSV_LINE_PATTERN = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
CSV_FIELD_PATTERN = f'"?((?<="){_QUOTED_CONTENT}|{_BARE_CONTENT})"?,'


def clean_line(col_name: str) -> Column:
    """Strip one leading byte order mark and one trailing carriage return from a line."""
    line = quoted(col_name)
    no_bom = (
        f"if(startswith({line}, {text(BYTE_ORDER_MARK)}), substr({line}, 2), {line})"
    )
    return F.expr(
        f"if(endswith({line}, {text(CARRIAGE_RETURN)}), left({no_bom}, length({no_bom}) - 1), {no_bom})"
    )


def is_blank(col_name: str) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return F.expr(f"ltrim({quoted(col_name)}) = ''")


def split_fields(col_name: str) -> Column:
    """Split a line into fields and strip their outer quotes (inner ones stay doubled); null if quoting is malformed."""
    line = quoted(col_name)
    return F.expr(f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE {text(VALID_CSV_LINE_PATTERN)}
            THEN regexp_extract_all({line} || ',', {text(CSV_FIELD_PATTERN)})
    END""")


def ascii_lower(col_name: str) -> Column:
    """Lowercase ASCII letters only. ``lower`` would also convert the Kelvin sign to 'k'."""
    return F.translate(quoted(col_name), string.ascii_uppercase, string.ascii_lowercase)
