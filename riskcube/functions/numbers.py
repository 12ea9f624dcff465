"""Column expressions for numeric parsing and null-preserving arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskcube.functions.sql import double, quoted, text

# Spark's cast also accepts '1d', 'NaN' and hexadecimal floats, so strings must match this pattern first.
NUMBER_PATTERN = (
    r"\A[ \t]*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+[ \t]*+\z"
)
MAX_CODE_MAGNITUDE = 1e15

# Fast path: nearly every categorical value is one of these, and a map lookup is far cheaper than parsing.
COMMON_CODE_LOOKUP = {
    code_str: code for code in range(14) for code_str in (f"{code}.0", f"{code}")
}


def _cast_if_integer_sql(value: str) -> str:
    return f"if(abs({value}) < {double(MAX_CODE_MAGNITUDE)} AND {value} % 1 = 0, try_cast({value} AS bigint), NULL)"


def _parse_cell_sql(name: str, data_type: str, cast_sql: str) -> str:
    """Build the SQL that parses a cell. Callers should reference the result twice.

    Subexpression elimination makes Spark evaluate a repeated expression once, in its own generated method. If
    inlined, the parsers for a wide row produce a method too large to JIT-compile, which is three times slower.
    """
    cell = quoted(name)
    entries = ",".join(
        f"{code_str}:{code}" for code_str, code in COMMON_CODE_LOOKUP.items()
    )
    lookup_sql = f"CAST(str_to_map({text(entries)}) AS map<string, {data_type}>)"
    return f"coalesce({lookup_sql}[{cell}], if({cell} RLIKE {text(NUMBER_PATTERN)}, {cast_sql}, NULL))"


def parse_measure(name: str) -> Column:
    """Parse a string column as finite doubles; null for anything that is not a plain decimal number."""
    value = _parse_cell_sql(name, "double", f"try_cast({quoted(name)} AS double) + 0D")
    return F.expr(
        f"if({value} > double('-inf') AND {value} < double('inf'), {value}, NULL)"
    )


def parse_code(name: str) -> Column:
    """Parse a string column as integers: '1', '1.0' and '10E-1' become 1, while '1.5' becomes null."""
    value = _parse_cell_sql(
        name, "bigint", _cast_if_integer_sql(f"try_cast({quoted(name)} AS double)")
    )
    return F.expr(f"greatest({value}, {value})")


def finite(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinities with null."""
    value = f"double({quoted(name)})"
    # Spark orders NaN above infinity, and adding zero normalizes -0.0 to 0.0.
    return F.expr(f"if(abs({value}) < double('inf'), {value} + 0D, NULL)")


def whole(name: str) -> Column:
    """Cast a fractional column to bigint, replacing non-integer and out-of-range values with null."""
    return F.expr(_cast_if_integer_sql(f"double({quoted(name)})"))


def clip(name: str, low: float, high: float) -> Column:
    """Clip a column to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = quoted(name)
    lower = double(low)
    upper = double(high)
    return F.expr(
        f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} ELSE {value} END"
    )


def zero_small_values(name: str, tolerance: float) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with zero."""
    return F.expr(f"if(abs({quoted(name)}) < {double(tolerance)}, 0D, {quoted(name)})")
