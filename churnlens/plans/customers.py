"""Initialize a store and sync its customers table with the account feed."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from churnlens import tables
from churnlens.operators.accounts import merge_records
from churnlens.operators.validation import check_customer_records
from churnlens.session import run_concurrently
from churnlens.sources.store import Store

CORE_TABLES = (
    tables.CUSTOMERS,
    tables.ALERTS,
    tables.INTERVENTIONS,
    tables.KNOWLEDGE_BASE,
    tables.EVENT_LOG,
)


def validate_customer_feed(store: Store, feed: DataFrame) -> None:
    """Upsert valid and rejected account records into separate tables, leaving the customers table unchanged."""
    validated_df = check_customer_records(feed)
    run_concurrently(
        store.spark,
        lambda: store.upsert(
            tables.VALID_CUSTOMER_RECORDS, validated_df.filter("is_valid")
        ),
        lambda: store.upsert(
            tables.REJECTED_CUSTOMER_RECORDS, validated_df.filter("NOT is_valid")
        ),
    )


def load_customers(
    store: Store, feed: DataFrame, as_of: datetime, stamp_updates: bool = True
) -> None:
    """Merge valid account records into the customers table and quarantine invalid ones."""
    validated_df = check_customer_records(feed)
    valid_df = validated_df.filter("is_valid")
    merge_func = partial(
        merge_records, records=valid_df, as_of=as_of, stamp_updates=stamp_updates
    )
    run_concurrently(
        store.spark,
        lambda: store.update(
            tables.CUSTOMERS, valid_df.selectExpr("customer_id AS id"), merge_func
        ),
        lambda: store.upsert(
            tables.REJECTED_CUSTOMER_RECORDS, validated_df.filter("NOT is_valid")
        ),
    )


def set_up_store(
    store: Store, seed_customers: DataFrame | None, as_of: datetime
) -> None:
    """Create any missing core tables and load the seed customers without marking them as updated."""
    run_concurrently(
        store.spark, *(partial(store.create, table) for table in CORE_TABLES)
    )
    if seed_customers is not None:
        load_customers(store, seed_customers, as_of, stamp_updates=False)
