"""The star schema: customer and product dimensions and the sales fact table.

Nothing is deduplicated here. Each duplicate of a natural key in a source gets its own dimension
row and surrogate key, and fans out the fact rows that reference it. The data quality checks
report these duplicates.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod

from smeltery.functions.dates import month_start
from smeltery.functions.text import UNKNOWN
from smeltery.operators.blocks import block_join
from smeltery.operators.frames import alias_columns
from smeltery.operators.joins import fanout_join, lookup_join
from smeltery.operators.ordering import ascending, with_sequential_key
from smeltery.session import run_concurrently
from smeltery.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
    Layer,
)

# Gold column names, mapped to the SQL expressions that derive them from silver columns.
CUSTOMER_COLUMNS = {
    "customer_id": "cst_id",
    "customer_number": "cst_key",
    "first_name": "cst_firstname",
    "last_name": "cst_lastname",
    "gender": f"coalesce(nullif(cst_gndr, '{UNKNOWN}'), gen, '{UNKNOWN}')",
    "birth_date": "bdate",
    "country": "cntry",
    "marital_status": "cst_marital_status",
    "create_date": "cst_create_date",
}
PRODUCT_COLUMNS = {
    "product_id": "prd_id",
    "product_number": "prd_key",
    "product_name": "prd_nm",
    "category_id": "cat_id",
    "category": "cat",
    "sub_category": "subcat",
    "maintenance": "maintenance",
    "cost": "prd_cost",
    "product_line": "prd_line",
    "start_date": "prd_start_dt",
}
FACT_COLUMNS = {
    "order_number": "sls_order_nm",
    "product_key": "product_key",
    "customer_key": "customer_key",
    "order_date": "sls_order_dt",
    "shipping_date": "sls_ship_dt",
    "due_date": "sls_due_dt",
    "sales_amount": "sls_sales",
    "quantity": "sls_quantity",
    "price": "sls_price",
}

# Sort orders for surrogate key assignment. Rows that tie are identical in every column.
CUSTOMER_ORDER = ("customer_id", "gender", "birth_date", "country")
PRODUCT_ORDER = (
    "start_date",
    "product_number",
    "product_id",
    "product_name",
    "category_id",
    "category",
    "sub_category",
    "maintenance",
    "cost",
    "product_line",
)

# Dimension attributes included in the denormalized export.
WIDE_CUSTOMER_COLUMNS = (
    "customer_id",
    "gender",
    "birth_date",
    "country",
    "marital_status",
)
WIDE_PRODUCT_COLUMNS = (
    "product_number",
    "product_name",
    "category",
    "sub_category",
    "product_line",
    "cost",
)

ORDER_MONTH = "order_month"


class StarSchema(NamedTuple):
    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame

    def joined(self) -> DataFrame:
        """Left join the fact table to both dimensions on their surrogate keys."""
        facts = self.fact_sales
        lookups = (
            ("customer_key", self.dim_customers),
            ("product_key", self.dim_products),
        )
        is_stored = ORDER_MONTH in facts.columns
        if (
            is_stored
            and (
                wide := block_join(
                    facts, *lookups, day="order_date", unit="order_number"
                )
            )
            is not None
        ):
            return wide.select(
                *facts.columns,
                *(name for key, dim in lookups for name in dim.columns if name != key),
            )
        for key, dimension in lookups:
            # Salt null keys to avoid skew. The salts are negative, so they never match a surrogate key.
            join_key = coalesce(
                key, -1 - pmod(F.hash("order_date", "sales_amount"), lit(2**20))
            )
            facts = facts.withColumn("_link", join_key).join(
                dimension.withColumnRenamed(key, "_link"), "_link", "left"
            )
        return facts.drop("_link")


DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES = STAR_TABLES = tuple(
    f"gold.{name}" for name in StarSchema._fields
)


class Dimension(NamedTuple):
    """A dimension definition: its silver source feeds, row builder, surrogate key order and join keys to sales."""

    name: str
    feeds: tuple[Feed, ...]
    rows: Callable[[Layer], DataFrame]
    order: tuple[str, ...]
    key: str
    natural_key: str
    sales_column: str

    @property
    def table(self) -> str:
        return f"gold.dim_{self.name}"

    @property
    def retired_table(self) -> str:
        """The table that reserves the surrogate keys of deleted rows, so they are never assigned to other rows."""
        return f"control.retired_{self.name}"

    def numbered(self, silver: Layer) -> DataFrame:
        return with_sequential_key(self.rows(silver), ascending(*self.order), self.key)


def build_select_list(columns: dict[str, str]) -> list[str]:
    return [f"{source} AS {name}" for name, source in columns.items()]


def conform_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Enrich CRM customers with ERP attributes. The CRM gender takes precedence unless it is unknown."""
    join_key = col("cid").alias("cst_key")
    erp = ("cst_key", demographics.select(join_key, "bdate", "gen")), (
        "cst_key",
        locations.select(join_key, "cntry"),
    )
    return fanout_join(customers, *erp).selectExpr(*build_select_list(CUSTOMER_COLUMNS))


def get_current_versions(products: DataFrame) -> DataFrame:
    return products.filter(col("prd_end_dt").isNull())


def customer_rows(silver: Layer) -> DataFrame:
    """Return the customer dimension without surrogate keys, for jobs that don't need them."""
    return conform_customers(silver(CUSTOMERS), silver(DEMOGRAPHICS), silver(LOCATIONS))


def product_rows(silver: Layer) -> DataFrame:
    """Return the product dimension without surrogate keys: current versions joined to their categories."""
    categories = silver(CATEGORIES).select(
        col("id").alias("cat_id"), "cat", "subcat", "maintenance"
    )
    products = fanout_join(
        get_current_versions(silver(PRODUCTS)), ("cat_id", categories)
    )
    return products.selectExpr(*build_select_list(PRODUCT_COLUMNS))


CUSTOMER_DIMENSION, PRODUCT_DIMENSION = DIMENSIONS = (
    Dimension(
        "customers",
        (CUSTOMERS, DEMOGRAPHICS, LOCATIONS),
        customer_rows,
        CUSTOMER_ORDER,
        key="customer_key",
        natural_key="customer_id",
        sales_column="sls_cust_id",
    ),
    Dimension(
        "products",
        (PRODUCTS, CATEGORIES),
        product_rows,
        PRODUCT_ORDER,
        key="product_key",
        natural_key="product_number",
        sales_column="sls_prd_key",
    ),
)


def dim_customers(silver: Layer) -> DataFrame:
    return CUSTOMER_DIMENSION.numbered(silver)


def dim_products(silver: Layer) -> DataFrame:
    return PRODUCT_DIMENSION.numbered(silver)


def build_dimensions(spark: SparkSession, silver: Layer) -> list[DataFrame]:
    """Build the customer and product dimensions concurrently, including their surrogate keys."""
    return run_concurrently(
        spark, lambda: dim_customers(silver), lambda: dim_products(silver)
    )


def join_sales_to_dimensions(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return order lines with gold column names, joined to all columns of both dimensions.

    Lines join to the current product version regardless of order date, and unmatched lines are kept.
    Surrogate keys are optional in the dimensions.
    """
    lines = fanout_join(
        sales.select(*SALES.columns),
        ("sls_cust_id", customers.withColumn("sls_cust_id", col("customer_id"))),
        ("sls_prd_key", products.withColumn("sls_prd_key", col("product_number"))),
    )
    sales_columns = {
        name: source for name, source in FACT_COLUMNS.items() if source in SALES.columns
    }
    return lines.select(
        *alias_columns(**sales_columns), *customers.columns, *products.columns
    )


def get_duplicate_customer_ids(customers: DataFrame) -> DataFrame:
    """Return every occurrence of each duplicated ``customer_id``. Jobs that use no customer attributes need only these.

    Other ids can't fan out the join: their order lines appear once, matched or not.
    """
    duplicates = customers.groupBy("customer_id").count().filter(col("count") > 1)
    return lookup_join(
        customers.select("customer_id"),
        duplicates.select("customer_id"),
        ["customer_id"],
        "left_semi",
    )


def fact_sales(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return order lines with their customer and product surrogate keys, null where unmatched."""
    keys = customers.select("customer_id", "customer_key"), products.select(
        "product_number", "product_key"
    )
    return join_sales_to_dimensions(sales, *keys).select(*FACT_COLUMNS)


def build_sales_wide(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the denormalized fact table, fetching each dimension's key and main attributes in a single join."""
    customers = customers.select("customer_key", *WIDE_CUSTOMER_COLUMNS)
    products = products.select("product_key", *WIDE_PRODUCT_COLUMNS)
    return join_sales_to_dimensions(sales, customers, products).select(
        *FACT_COLUMNS, *WIDE_CUSTOMER_COLUMNS, *WIDE_PRODUCT_COLUMNS
    )


def with_order_month(facts: DataFrame) -> DataFrame:
    """Add the fact table's partition column. Rows with a null order date get their own partition."""
    return facts.withColumn(ORDER_MONTH, month_start("order_date"))


def monthly_facts(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build fact rows with ``ORDER_MONTH`` from stored sales, partitioned so the write needs no further shuffle."""
    lines = block_join(
        sales.select(*SALES.columns),
        (
            "sls_cust_id",
            customers.select(*alias_columns(sls_cust_id="customer_id"), "customer_key"),
        ),
        (
            "sls_prd_key",
            products.select(
                *alias_columns(sls_prd_key="product_number"), "product_key"
            ),
        ),
        day="sls_order_dt",
        unit="sls_order_nm",
    )
    if lines is None:
        return with_order_month(fact_sales(sales, customers, products)).hint(
            "rebalance", ORDER_MONTH
        )
    return with_order_month(lines.select(*alias_columns(**FACT_COLUMNS)))


def build_star(silver: Layer) -> StarSchema:
    """Compute both dimensions and define the fact table on top of them."""
    sales = silver(SALES)
    customers, products = build_dimensions(sales.sparkSession, silver)
    return StarSchema(customers, products, fact_sales(sales, customers, products))
