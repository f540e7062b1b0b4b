"""Per-product demand forecasts, fitted in a single aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    explode,
    lit,
    make_date,
    sequence,
    when,
    zeroifnull,
)

from smeltery.functions.numbers import total
from smeltery.operators.frames import alias_columns

_NEGLIGIBLE_UNITS = 0.001


def forecast_demand(
    sales: DataFrame, products: DataFrame, forecast_year: int, num_years: int = 4
) -> DataFrame:
    """Forecast monthly units per ``product_number`` for ``forecast_year`` from the preceding ``num_years`` of sales.

    The model is a linear trend plus an intercept for each calendar month, fitted by least squares.
    With two or more full years it has a closed-form solution: the slope is the regression on year
    within calendar months, and each forecast extrapolates from the month's mean using that slope.
    """
    if num_years < 2:
        raise ValueError("A trend needs at least two years of history.")
    first_year = forecast_year - num_years
    last_year = forecast_year - 1
    mean_year = (first_year + last_year) / 2
    sum_of_squares = 12 * sum(
        (year - mean_year) ** 2 for year in range(first_year, last_year + 1)
    )

    year = F.year("sls_order_dt")
    month = F.month("sls_order_dt")
    units = col("sls_quantity")
    agg_cols = alias_columns(
        history_units=F.sum(units),
        yearly_growth=F.sum((year - mean_year) * units) / sum_of_squares,
        monthly_means=array(
            *(
                total(when(month == month_num, units)) / num_years
                for month_num in range(1, 13)
            )
        ),
    )
    history = sales.filter(year.between(first_year, last_year))
    coefficients = history.groupBy(col("sls_prd_key").alias("product_number")).agg(
        *agg_cols
    )

    prediction = element_at("monthly_means", col("month")) + col("yearly_growth") * (
        forecast_year - mean_year
    )
    forecast_cols = alias_columns(
        forecast_month=make_date(lit(forecast_year), "month", lit(1)),
        history_units=zeroifnull("history_units"),
        forecast_units=when(prediction >= _NEGLIGIBLE_UNITS, prediction).otherwise(0.0),
    )
    return (
        products.select("product_number")
        .dropna()
        .distinct()
        .join(coefficients, "product_number", "left")
        .withColumn("month", explode(sequence(lit(1), lit(12))))
        .select("product_number", *forecast_cols)
    )
