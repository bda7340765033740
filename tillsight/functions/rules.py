"""Row rules of the cleaning policy, as built-in Column expressions.

All rules are null-safe: a missing invoice is not a cancellation, a missing
stock code is not a product code, and a NaN price fails every price test.
They stay JVM-side, so Catalyst can push them into Parquet scans and fuse
them into generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A genuine product code: exactly five ASCII digits, then any number of ASCII
# letters, matched against the whole text (a trailing newline does not pass).
PRODUCT_CODE_PATTERN = r"\A[0-9]{5}[A-Za-z]*\z"

# Invoices that start with this upper-case letter are cancellations.
CANCELLATION_PREFIX = "C"

# Lines invoiced before this instant belong to the first trading year.
PERIOD_BOUNDARY = "2010-12-01 00:00:00"
FIRST_PERIOD = "Year 2009-2010"
SECOND_PERIOD = "Year 2010-2011"


def _c(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def is_cancellation(invoice: str | Column = "invoice") -> Column:
    """True when the invoice starts with upper-case 'C'; false for null."""
    return F.coalesce(_c(invoice).startswith(CANCELLATION_PREFIX), F.lit(False))


def is_product_code(stock_code: str | Column = "stock_code") -> Column:
    """True when the code wholly matches five ASCII digits plus ASCII letters."""
    return F.coalesce(_c(stock_code).rlike(PRODUCT_CODE_PATTERN), F.lit(False))


def valid_price(price: str | Column = "price") -> Column:
    """The price with NaN turned into null (Spark orders NaN above every number)."""
    p = _c(price)
    return F.when(F.isnan(p), F.lit(None).cast("double")).otherwise(p)


def positive(value: str | Column) -> Column:
    """value > 0 with NaN and null both false."""
    v = _c(value)
    return F.coalesce((v > 0) & ~F.isnan(v.cast("double")), F.lit(False))


def nonpositive(value: str | Column) -> Column:
    """value <= 0; NaN and null are false."""
    v = _c(value)
    return F.coalesce(v <= 0, F.lit(False))


def is_demand(
    invoice: str | Column = "invoice",
    stock_code: str | Column = "stock_code",
    quantity: str | Column = "quantity",
    price: str | Column = "price",
) -> Column:
    """The four row rules: not cancelled, quantity > 0, product code, price > 0."""
    return ~is_cancellation(invoice) & positive(quantity) & is_product_code(stock_code) & positive(price)


def demand_filter() -> Column:
    """The four row rules written for ``filter``: same rows as ``is_demand``.

    In a filter a null drops the row just as false does, so the rules can be
    plain comparisons, which Spark pushes into the Parquet scan (quantity > 0,
    price > 0, invoice prefix); only the NaN and code-pattern tests run after.
    """
    invoice, code, q, p = F.col("invoice"), F.col("stock_code"), F.col("quantity"), F.col("price")
    return (
        (invoice.isNull() | ~invoice.startswith(CANCELLATION_PREFIX))
        & (q > 0)
        & (p > 0)
        & ~F.isnan(p)
        & code.rlike(PRODUCT_CODE_PATTERN)
    )


def line_revenue(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """Signed quantity x price; null when the price is NaN or missing."""
    return _c(quantity).cast("double") * valid_price(price)


def source_period(ts: str | Column = "invoice_date") -> Column:
    """Trading-year label; a missing timestamp falls in the second year."""
    return F.when(_c(ts) < F.lit(PERIOD_BOUNDARY).cast("timestamp_ntz"), F.lit(FIRST_PERIOD)).otherwise(
        F.lit(SECOND_PERIOD)
    )


# The same rules in DuckDB SQL, for checking the analyses against DuckDB over a table of raw lines.


def nan_sql(expr: str) -> str:
    """NaN test in DuckDB. Written via isfinite because DuckDB folds isnan() to false
    when Parquet statistics (which leave NaN out) show a finite range."""
    return f"(NOT isfinite({expr}) AND NOT isinf({expr}))"


CANCELLATION_SQL = "coalesce(starts_with(invoice, 'C'), false)"
PRODUCT_CODE_SQL = "coalesce(regexp_full_match(stock_code, '[0-9]{5}[A-Za-z]*'), false)"
POSITIVE_PRICE_SQL = f"(price > 0 AND NOT {nan_sql('price')})"
DEMAND_SQL = f"(NOT {CANCELLATION_SQL} AND quantity > 0 AND {PRODUCT_CODE_SQL} AND {POSITIVE_PRICE_SQL})"
