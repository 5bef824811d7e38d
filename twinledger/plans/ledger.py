"""A ledger of mismatches across the daily runs: when each key opened and whether late data healed it.

A run sees what arrived by its run date. A key's comparison only changes when rows of that key arrive, so
it is computed once for each such day instead of once for each run, and counts for all runs up to the next
change. Runs are taken up in order and each is counted once: their results are kept as committed entries
whose first and last dates and counts add up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from twinledger.config import ReconcileConfig
from twinledger.functions.dates import trailing_window
from twinledger.operators.aggregate import aggregate, regroup
from twinledger.operators.align import JOIN_KEYS, reconcile
from twinledger.operators.prepare import (FEED_KEYS, METRICS, clean_feed, clean_warehouse, select_feed,
                                          warehouse_report)
from twinledger.sources.commit_log import CommitLog
from twinledger.sources.tables import Tables, schema_of

ENTRIES = schema_of(*[(key, StringType()) for key in JOIN_KEYS], ("first_open", DateType()), ("last_open", DateType()),
                    ("n_runs_open", LongType()))


def _runs(day: Column, first: dt.date, last: dt.date, days: int) -> tuple[Column, Column]:
    """The first and last run between ``first`` and ``last`` whose window holds a day."""
    return F.greatest(F.date_add(day, 1), F.lit(first)), F.least(F.date_add(day, days), F.lit(last))


def open_keys(tables: Tables, cfg: ReconcileConfig, first: dt.date, last: dt.date, days: int = 30) -> DataFrame:
    """For every key that mismatches in a run from ``first`` to ``last``: first and last such run, and their number."""
    cfg = cfg.with_window(trailing_window(first, days)[0], trailing_window(last, days)[1])

    def seen_from(day: Column, arrival: str) -> Column:
        """The first run that sees a row; null if none does any more."""
        start, end = _runs(day, first, last, days)
        run = F.greatest(F.to_date(arrival), start)
        return F.when(run <= end, run)

    feed = select_feed(tables.feed_rows, cfg).withColumn("run", seen_from(F.to_date("report_date"), "fetched_at"))
    feed = regroup(clean_feed(feed.where("run is not null"), cfg, carry=("run",)), [*FEED_KEYS, "run"], METRICS,
                   cfg.metric_type)
    facts = warehouse_report(tables.hotel_facts, tables.hotels, tables.channels, tables.sub_channels,
                             cfg.company_group_id, cfg.start, cfg.end, cfg.warehouse_countries, measures=METRICS,
                             extra_fact_keys={"run": seen_from(F.col("date"), "loadedAt")}).where("run is not null")
    # groups that only cleaning makes equal stay apart, as in the comparison
    facts = clean_warehouse(facts.withColumn("raw", F.struct("hotelCode", "channelName", "subChannelName")), cfg,
                            carry=("run", "raw"))
    changes = feed.select(*JOIN_KEYS, "run").union(facts.select(*JOIN_KEYS, "run")).distinct()

    def as_of(side: DataFrame) -> DataFrame:
        """A side's rows for each run at which its key changes."""
        return side.withColumnRenamed("run", "since").join(changes, list(JOIN_KEYS)).where("since <= run")

    left = regroup(as_of(feed), [*FEED_KEYS, "run"], METRICS, cfg.metric_type)
    right = aggregate(as_of(facts), [*FEED_KEYS, "raw", "run"], {m: m for m in METRICS})
    compared = reconcile(left, right, keys=(*JOIN_KEYS, "run"), tolerance=cfg.tolerance, dtype=cfg.metric_type)
    states = compared.groupBy(*JOIN_KEYS, "run").agg(F.max("hasDiff").alias("open"))
    following = F.lead("run").over(Window.partitionBy(*JOIN_KEYS).orderBy("run"))
    until = F.coalesce(F.date_sub(following, 1), _runs(F.to_date("date"), first, last, days)[1])
    return states.withColumn("until", until).where("open = 1").groupBy(*JOIN_KEYS).agg(
        F.min("run").alias("first_open"), F.max("until").alias("last_open"),
        F.sum(F.datediff("until", "run") + 1).alias("n_runs_open"))


def update_ledger(tables: Tables, cfg: ReconcileConfig, store: CommitLog, first: dt.date, last: dt.date,
                  days: int = 30) -> DataFrame:
    """Add the runs up to ``last`` that aren't in the ledger yet, the first of them ``first``; returns the ledger."""
    done = store.last_batch()
    if done is not None:
        first = max(first, dt.date.fromordinal(done + 1))
    if first <= last:
        run = CommitLog.new_run()
        store.write("entries", run, open_keys(tables, cfg, first, last, days).select(*ENTRIES.fieldNames()))
        store.commit(run, last.toordinal())
    return ledger(store, days)


def ledger(store: CommitLog, days: int = 30) -> DataFrame:
    """One row per key that was ever open; ``state`` is ``open`` if it is in the last run that holds its date."""
    done = dt.date.fromordinal(store.last_batch())
    last_run = F.least(F.date_add(F.to_date("date"), days), F.lit(done))
    return store.read("entries", ENTRIES).groupBy(*JOIN_KEYS).agg(
        F.min("first_open").alias("first_open"), F.max("last_open").alias("last_open"),
        F.sum("n_runs_open").alias("n_runs_open")).withColumn(
        "state", F.when(F.col("last_open") == last_run, "open").otherwise("healed"))
