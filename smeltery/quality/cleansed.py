"""Non-blocking silver layer checks for data that would be missing, duplicated or incorrect in the star schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    zeroifnull,
)

from smeltery.functions.numbers import total
from smeltery.gold.star import get_current_versions, customer_rows, product_rows
from smeltery.operators.frames import alias_columns, pin, explode_rows, union_all
from smeltery.operators.joins import lookup_join
from smeltery.operators.ordering import PLACE, RANGE, with_window_columns
from smeltery.session import parallel_map
from smeltery.silver.reading import parse_values, is_parseable, typed
from smeltery.silver.rules import sales_values
from smeltery.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Layer,
)


def check_rules(df: DataFrame, failure_conditions: Mapping[str, Column]) -> DataFrame:
    """Evaluate all rules in one pass and return one row per rule. A true condition is a failure; null is not."""
    outcomes = (
        struct(
            *alias_columns(
                rule=lit(rule),
                checked_rows=F.count("*"),
                failed_rows=count_if(condition),
            )
        )
        for rule, condition in failure_conditions.items()
    )
    counts_df = df.agg(array(*outcomes).alias("outcomes")).select(inline("outcomes"))
    return counts_df.withColumn("passed", col("failed_rows") == 0)


def silver_rules(silver: Layer) -> DataFrame:
    """Check sales and products against business rules that are expected but not enforced."""
    sales_failures = {
        "order_date_missing": isnull("sls_order_dt"),
        "shipped_before_order": col("sls_ship_dt") < col("sls_order_dt"),
        "due_before_order": col("sls_due_dt") < col("sls_order_dt"),
        "sales_not_positive": zeroifnull("sls_sales") <= 0,
        "quantity_not_positive": zeroifnull("sls_quantity") <= 0,
    }
    product_failures = {
        "start_missing": isnull("prd_start_dt"),
        "end_before_start": col("prd_end_dt") < col("prd_start_dt"),
        "cost_negative": col("prd_cost") < 0,
    }
    return check_rules(silver(SALES), sales_failures).union(
        check_rules(silver(PRODUCTS), product_failures)
    )


def orphan_keys(silver: Layer) -> DataFrame:
    """Return the unmatched foreign keys in each of the star schema's five joins. Null keys never match.

    Both sides of every relationship are counted in one aggregation, so each table is read once with no joins.
    """

    def explode_join_keys(
        df: DataFrame, foreign_keys: dict[str, str], referenced_keys: dict[str, str]
    ) -> DataFrame:
        key_rows = (
            {
                "link": link,
                "key_value": col(column).cast("string"),
                "refers": link in foreign_keys,
            }
            for link, column in (foreign_keys | referenced_keys).items()
        )
        return df.select(explode_rows(*key_rows))

    erp_foreign_keys = {
        "customer_demographics": "cst_key",
        "customer_location": "cst_key",
    }
    join_key_dfs = [
        explode_join_keys(
            silver(SALES),
            {"sales_customer": "sls_cust_id", "sales_product": "sls_prd_key"},
            {},
        ),
        explode_join_keys(
            silver(CUSTOMERS), erp_foreign_keys, {"sales_customer": "cst_id"}
        ),
        explode_join_keys(
            get_current_versions(silver(PRODUCTS)),
            {"product_category": "cat_id"},
            {"sales_product": "prd_key"},
        ),
        explode_join_keys(silver(CATEGORIES), {}, {"product_category": "id"}),
        explode_join_keys(silver(DEMOGRAPHICS), {}, {"customer_demographics": "cid"}),
        explode_join_keys(silver(LOCATIONS), {}, {"customer_location": "cid"}),
    ]
    return (
        union_all(join_key_dfs)
        .groupBy("link", "key_value")
        .agg(*alias_columns(row_count=count_if("refers"), unmatched=bool_and("refers")))
        .filter((col("row_count") > 0) & (col("unmatched") | isnull("key_value")))
        .drop("unmatched")
    )


def customer_sources(silver: Layer) -> DataFrame:
    """Return customer numbers that don't appear exactly once in the CRM and each ERP feed, or whose genders conflict."""
    source_dfs = [
        silver(CUSTOMERS).select(
            *alias_columns(customer_number="cst_key", crm="cst_gndr")
        ),
        silver(DEMOGRAPHICS).select(*alias_columns(customer_number="cid", erp="gen")),
        silver(LOCATIONS).select(
            *alias_columns(customer_number="cid", country="cntry")
        ),
    ]

    def has_gender_pair(crm_gender: str, erp_gender: str) -> Column:
        return bool_or(col("crm").eqNullSafe(crm_gender)) & bool_or(
            col("erp").eqNullSafe(erp_gender)
        )

    metrics = alias_columns(
        crm_rows=F.count("crm"),
        demographic_rows=F.count("erp"),
        location_rows=F.count("country"),
        gender_conflict=has_gender_pair("Male", "Female")
        | has_gender_pair("Female", "Male"),
    )
    return (
        union_all(source_dfs, fill_missing=True)
        .dropna(subset="customer_number")
        .groupBy("customer_number")
        .agg(*metrics)
        .filter(
            "gender_conflict OR crm_rows != 1 OR demographic_rows != 1 OR location_rows != 1"
        )
    )


def _duplicate_dimension_keys(silver: Layer) -> list[DataFrame]:
    """Return duplicate customer ids and product numbers with their ``dimension_rows``, using sales column names."""

    def find_duplicates(keys_df: DataFrame) -> DataFrame:
        counts_df = (
            keys_df.dropna()
            .groupBy(keys_df.columns)
            .agg(F.count("*").alias("dimension_rows"))
        )
        return pin(counts_df.filter(col("dimension_rows") > 1))

    customer_keys_df = customer_rows(silver).select(
        col("customer_id").alias("sls_cust_id")
    )
    product_keys_df = product_rows(silver).select(
        col("product_number").alias("sls_prd_key")
    )
    return parallel_map(
        customer_keys_df.sparkSession,
        find_duplicates,
        [customer_keys_df, product_keys_df],
    )


def join_fanout(silver: Layer) -> DataFrame:
    """Return each duplicate natural key in a dimension, with the extra fact rows and sales that it alone causes."""
    keys = [
        {"dimension": "customer", "natural_key": col("sls_cust_id").cast("string")},
        {"dimension": "product", "natural_key": col("sls_prd_key")},
    ]
    keys_with_duplicates = zip(keys, _duplicate_dimension_keys(silver))
    duplicates_df = union_all(
        df.select(explode_rows(key), "dimension_rows")
        for key, df in keys_with_duplicates
    )
    sales_by_key_df = (
        silver(SALES)
        .select(explode_rows(*keys), "sls_sales")
        .groupBy("dimension", "natural_key")
        .agg(*alias_columns(line_count=F.count("*"), amount=F.sum("sls_sales")))
    )
    extra_matches = col("dimension_rows") - 1
    fanout_metrics = alias_columns(
        extra_rows=col("line_count") * extra_matches,
        extra_sales=col("amount") * extra_matches,
    )
    joined_df = duplicates_df.join(
        sales_by_key_df, ["dimension", "natural_key"], "left"
    ).fillna(0)
    return joined_df.select(*duplicates_df.columns, "line_count", *fanout_metrics)


def layer_totals(
    raw_sales_df: DataFrame, sales_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Reconcile sales row counts and amounts from bronze to gold, with a stage for each adjustment.

    Each layer is measured from its own table, so if bronze, rejections and repairs don't sum to silver,
    something else has modified it.
    """
    parsed_df = parse_values(SALES, raw_sales_df).select(
        *sales_values(), *alias_columns(kept=is_parseable(), raw=typed("sls_sales"))
    )
    valid_flag = col("kept").cast("bigint")
    rejected_flag = (~col("kept")).cast("bigint")
    raw_amount = zeroifnull("raw")
    cleansed_amount = zeroifnull("sls_sales")

    def aggregate_stages(
        df: DataFrame, **stages: tuple[Column | int, Column]
    ) -> DataFrame:
        totals = (
            struct(
                *alias_columns(
                    stage=lit(stage),
                    line_count=total(lit(count)),
                    sales_amount=total(amount),
                )
            )
            for stage, (count, amount) in stages.items()
        )
        return df.agg(array(*totals).alias("stages")).select(inline("stages"))

    layer_dfs = [
        aggregate_stages(
            parsed_df,
            bronze=(1, raw_amount),
            rejected=(-rejected_flag, -rejected_flag * raw_amount),
            repairs=(0, valid_flag * (cleansed_amount - raw_amount)),
        ),
        aggregate_stages(
            sales_df, silver=(1, cleansed_amount), fanout=(-1, -cleansed_amount)
        ),
        aggregate_stages(
            fact_df, fanout=(1, col("sales_amount")), gold=(1, col("sales_amount"))
        ),
    ]
    return (
        union_all(layer_dfs)
        .groupBy("stage")
        .agg(*(total(name).alias(name) for name in ("line_count", "sales_amount")))
    )


def price_outliers(sales_df: DataFrame, factor: int = 3) -> DataFrame:
    """Return order lines priced more than ``factor`` times above or below their product's exact lower median.

    Amount reconciliation can't detect these, since the amount is consistent with the wrong price. The median
    is computed from a cumulative count over each product's distinct prices, bucketed by price range.
    """
    lines_df = sales_df.filter(
        isnotnull("sls_prd_key") & (col("sls_price") > 0)
    ).select(
        *alias_columns(
            order_number="sls_order_nm",
            product_number="sls_prd_key",
            order_date="sls_order_dt",
            price="sls_price",
        )
    )
    price_counts_df = pin(lines_df.groupBy("product_number", "price").count())
    bucketed_df = price_counts_df.withColumns(
        {RANGE: shiftright("price", 16), PLACE: col("price")}
    )
    cumulative_df = with_window_columns(
        bucketed_df, ["product_number"], running={"so_far": col("count")}
    )
    line_counts_df = price_counts_df.groupBy("product_number").agg(
        F.sum("count").alias("size")
    )
    upper_half_df = lookup_join(
        cumulative_df, line_counts_df, ["product_number"]
    ).filter(col("so_far") * 2 >= col("size"))
    medians_df = pin(
        upper_half_df.groupBy("product_number").agg(
            F.min("price").alias("median_price")
        )
    )
    price = col("price")
    median = col("median_price")
    is_outlier = (price > median * factor) | (price * factor < median)
    outliers_df = (
        lines_df.join(medians_df, "product_number")
        .filter(is_outlier)
        .sortWithinPartitions("product_number")
    )
    return outliers_df.select(*lines_df.columns, "median_price")
