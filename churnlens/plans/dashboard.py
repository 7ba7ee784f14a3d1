"""Publish the dashboard tables."""

from __future__ import annotations

from churnlens.operators.alerts import top_alerts
from churnlens.operators.exposure import headline_figures
from churnlens.operators.interventions import review_queue
from churnlens.session import run_concurrently
from churnlens.sources.store import Store
from churnlens.tables import (
    ALERTS,
    CUSTOMERS,
    SUMMARY_METRICS,
    INTERVENTIONS,
    REVIEW_QUEUE,
    TOP_ALERTS,
)

DASHBOARD = "dashboard"


def refresh_dashboard(store: Store) -> Store:
    """Publish the summary metrics, top alerts and review queue as one release, and return it.

    Each source table is opened once and its files are immutable, so all three outputs reflect the same snapshot.
    """
    alerts_df, customers_df, interventions_df = (
        store.read(table) for table in (ALERTS, CUSTOMERS, INTERVENTIONS)
    )
    with store.new_release(DASHBOARD) as release:
        run_concurrently(
            store.spark,
            lambda: release.replace(
                REVIEW_QUEUE, review_queue(interventions_df, alerts_df, customers_df)
            ),
            lambda: release.replace(
                SUMMARY_METRICS,
                headline_figures(alerts_df, customers_df, interventions_df),
            ),
            lambda: release.replace(TOP_ALERTS, top_alerts(alerts_df, customers_df)),
        )
    return release
