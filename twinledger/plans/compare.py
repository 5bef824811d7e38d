"""The comparison of one configuration, from input tables to flagged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from twinledger.config import ReconcileConfig
from twinledger.operators.align import reconcile
from twinledger.operators.prepare import prepare_feed, prepare_warehouse
from twinledger.sources.tables import Tables


def feed_side(tables: Tables, cfg: ReconcileConfig) -> DataFrame:
    return prepare_feed(tables.feed_rows, cfg)


def warehouse_side(tables: Tables, cfg: ReconcileConfig) -> DataFrame:
    return prepare_warehouse(tables.hotel_facts, tables.hotels, tables.channels, tables.sub_channels, cfg)


def comparison(tables: Tables, cfg: ReconcileConfig) -> DataFrame:
    """All comparison columns for one site, tenant and window."""
    return reconcile(feed_side(tables, cfg), warehouse_side(tables, cfg), metrics=cfg.metrics,
                     tolerance=cfg.tolerance, dtype=cfg.metric_type)
