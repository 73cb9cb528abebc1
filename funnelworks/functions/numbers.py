"""Exact rounding and safe division."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from funnelworks.functions.columns import ColumnOrName, as_column

MONEY = "decimal(18,2)"


def money(amount: ColumnOrName) -> Column:
    return as_column(amount).cast(MONEY)


def round_metric(amount: ColumnOrName) -> Column:
    """Round to the nearest integer, with ties rounded away from zero."""
    return F.round(amount).cast("long")


def parse_number(text: ColumnOrName) -> Column:
    """Parse digits with an optional fractional part. Return null for signs, exponents or surrounding whitespace."""
    text = as_column(text)
    return when(text.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def safe_ratio(numerator: str, denominator: str, guard: str = "positive") -> Column:
    """Divide two integer SQL expressions and round to the nearest integer, with ties rounded away from zero.

    With guard 'positive', a zero, negative or null denominator returns 0. With 'nonzero', only zero does,
    and nulls propagate. Integer arithmetic keeps the rounding exact: revenue multiplies rounded
    means by large counts, which would amplify any floating-point error in rounding a tie.
    """
    num_sql = f"({numerator})"
    denom_sql = f"({denominator})"
    guard_conditions = {
        "positive": f"coalesce({denom_sql}, 0) <= 0",
        "nonzero": f"{denom_sql} = 0",
    }
    if guard not in guard_conditions:
        raise ValueError(f"unknown guard {guard!r}; choose 'positive' or 'nonzero'")
    return expr(
        f"if({guard_conditions[guard]}, 0, {num_sql} div {denom_sql} + (2 * ({num_sql} % {denom_sql})) div {denom_sql})"
    )
