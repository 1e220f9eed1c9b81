"""Numeric missing-value handling and error metrics."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, greatest, lit, log1p, sqrt, when

from panelcast.functions.names import quote_identifiers

DECIMAL_PATTERN = r"^[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(number) < math.inf, number)


def nullify_non_finite(table: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all double columns."""
    nullify_template = "IF(abs({0}) < double('inf'), {0}, NULL) AS {0}"
    return table.selectExpr(
        *(
            (nullify_template if dtype == "double" else "{0}").format(
                quote_identifiers(name)
            )
            for name, dtype in table.dtypes
        )
    )


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with optional sign and exponent. Return null if invalid."""
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def log1p_positive(number: Column) -> Column:
    """Return ln(1 + x) for positive x, and 0 for non-positive or null values."""
    return log1p(greatest(number, lit(0.0)))


def rmse(error: Column) -> Column:
    """Return an aggregate expression for root mean squared error, ignoring nulls."""
    return sqrt(avg(error * error))


def mae(error: Column) -> Column:
    """Return an aggregate expression for mean absolute error, ignoring nulls."""
    return avg(F.abs(error))
