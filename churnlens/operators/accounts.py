"""Filter, look up and upsert customers.

The customer table grows with the business, so no join here forces a broadcast: Spark broadcasts it
while it is small and otherwise splits partitions skewed by high-volume customers.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.scoring import HIGH_VALUE_MRR
from churnlens.functions.times import utc_literal
from churnlens.operators.keys import latest_per_key

# The columns that a feed record overwrites.
FEED_VALUE_COLUMNS = ("name", "mrr", "plan", "industry")


def with_customer(df: DataFrame, customers: DataFrame, how: str = "inner") -> DataFrame:
    """Add the current ``customer_name``, ``mrr``, ``plan`` and ``industry`` by joining on ``customer_id``."""
    accounts = customers.selectExpr(
        "id AS customer_id", "name AS customer_name", "mrr", "plan", "industry"
    )
    return df.join(accounts, "customer_id", how)


def with_is_known(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``is_known``: whether ``customer_id`` has an exact match in ``customers``."""
    known_ids = customers.selectExpr("id AS customer_id", "true AS is_known")
    return df.join(known_ids, "customer_id", "left").withColumn(
        "is_known", F.col("is_known").isNotNull()
    )


def filter_by_plan(customers: DataFrame, plan: str) -> DataFrame:
    return customers.filter(F.col("plan") == plan)


def high_value(
    customers: DataFrame, min_mrr: Decimal | int = HIGH_VALUE_MRR
) -> DataFrame:
    return customers.filter(F.col("mrr") >= min_mrr)


def look_up_customers(ids: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per distinct non-null ``customer_id`` in ``ids``, with ``is_known`` and the customer's columns."""
    requested_ids = ids.select("customer_id").dropna().distinct()
    joined = requested_ids.join(customers, F.col("customer_id") == F.col("id"), "left")
    return joined.withColumn("is_known", F.col("id").isNotNull()).drop("id")


def merge_records(
    customers: DataFrame,
    records: DataFrame,
    as_of: datetime,
    stamp_updates: bool = True,
) -> DataFrame:
    """Upsert the latest valid feed record for each customer into ``customers``.

    A record overwrites all four values, so a null industry clears the stored one. Each row tracks the
    version last applied, so an older record never overwrites it, even if it arrives out of order.
    """
    latest_records = latest_per_key(
        records, ["customer_id"], ["changed_at", "change_id"]
    ).selectExpr(
        "customer_id AS id",
        f"struct({', '.join(FEED_VALUE_COLUMNS)}, changed_at AS last_changed_at, change_id AS last_change_id) AS record",
    )
    version_columns = ("last_changed_at", "last_change_id")
    is_new = F.col("created_at").isNull()
    should_apply = F.col("record").isNotNull() & (
        F.struct(*(f"record.{name}" for name in version_columns))
        > F.struct(*version_columns)
    )

    updates = {
        name: F.when(should_apply, F.col(f"record.{name}")).otherwise(F.col(name))
        for name in FEED_VALUE_COLUMNS + version_columns
    }
    updates["created_at"] = F.coalesce("created_at", utc_literal(as_of))
    if stamp_updates:
        updates["updated_at"] = F.when(
            should_apply & ~is_new, utc_literal(as_of)
        ).otherwise(F.col("updated_at"))
    return (
        customers.join(latest_records, "id", "full").withColumns(updates).drop("record")
    )
