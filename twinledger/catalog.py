"""Named jobs over one dataset folder, each a function of (spark, base_dir) returning a DataFrame.

``DAILY`` is the configuration of the daily comparison: site 4101 of company group 71, the 30
days before the run date 2024-04-01 (2024-03-02 to 2024-03-31).  Jobs that write (snapshots,
logs, landed tables) write into a fresh folder under the session's shared checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.config import ReconcileConfig
from twinledger.functions.dates import trailing_window
from twinledger.operators import analysis, diagnosis, quality
from twinledger.operators.align import mismatches, reconcile
from twinledger.operators.prepare import FEED_KEYS, METRICS, clean_feed, prepare_warehouse, warehouse_report
from twinledger.operators.aggregate import regroup
from twinledger.operators.star import star_join as join_star
from twinledger.plans import compare, current, incremental, ingest as ingest_plan, job, ledger, outbox, service, specs
from twinledger.sources import payloads
from twinledger.sources.commit_log import CommitLog
from twinledger.sources.service import read_reports, recorded_transport
from twinledger.sources.sinks import read_log, read_snapshot
from twinledger.sources.tables import Tables, stream_table
from twinledger.streaming import facts as sfacts, feed as sfeed, runner
from twinledger.session import shared_dir
from twinledger.functions.json_attrs import json_scalar

DAILY_AS_OF = dt.date(2024, 4, 1)
DAILY = ReconcileConfig.trailing(site_id=4101, company_group_id=71, as_of=DAILY_AS_OF)
# The span covered by the datasets: report and stay days of the first quarter of 2024.
DATA_SPAN = (dt.date(2024, 1, 1), dt.date(2024, 3, 31))


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _workspace(spark: SparkSession, job_name: str, output: str | None = None) -> str:
    """The folder a job writes to: ``output``, where a later call resumes, or else a new one."""
    return output or f"{shared_dir(spark)}/twinledger/{job_name}/{uuid.uuid4().hex[:12]}"


def _sides(spark: SparkSession, base_dir: str, cfg: ReconcileConfig = DAILY) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, base_dir)
    return compare.feed_side(t, cfg), compare.warehouse_side(t, cfg)


# --- the comparison and its sides -------------------------------------------------------------

def feed_prepared(spark: SparkSession, base_dir: str) -> DataFrame:
    """Left side of the daily comparison: the cleaned, regrouped report feed."""
    return compare.feed_side(Tables(spark, base_dir), DAILY)


def warehouse_prepared(spark: SparkSession, base_dir: str) -> DataFrame:
    """Right side of the daily comparison: the warehouse report with cleaned labels."""
    return compare.warehouse_side(Tables(spark, base_dir), DAILY)


def reconcile_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily comparison: both sides aligned on four keys, diffs and flags."""
    return compare.comparison(Tables(spark, base_dir), DAILY)


def reconcile_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged rows of the daily comparison."""
    return mismatches(reconcile_comparison(spark, base_dir))


def reconcile_comparison_legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily comparison under the original job's pattern label rule and floating-point metrics."""
    return compare.comparison(Tables(spark, base_dir), DAILY.legacy())


def reconcile_symmetric(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily comparison with the warehouse side also cleared of SEO rows and regrouped."""
    left, right = _sides(spark, base_dir)
    right = regroup(right.where(~F.col("channelName").eqNullSafe(DAILY.excluded_channel)), FEED_KEYS, METRICS)
    return reconcile(left, right)


def reconcile_brand_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily comparison with brand as a fifth join key."""
    left, right = _sides(spark, base_dir)
    right = regroup(right, FEED_KEYS, METRICS)
    keys = ("hotelCode", "date", "channelName", "subChannelName", "brand")
    return reconcile(left, right, keys=keys, carry=())


def reconcile_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pass/fail row of the daily comparison (run time now, location of its snapshot)."""
    run_ts = _now()
    location = job.snapshot_location(f"{_workspace(spark, 'reconcile_run')}/snapshots", run_ts)
    return job.summarize(reconcile_comparison(spark, base_dir), DAILY, run_ts, location)


def reconcile_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily job: comparison, dated CSV snapshot, run-log entry; returns the summary."""
    return job.run(spark, Tables(spark, base_dir), DAILY, _now(), _workspace(spark, "reconcile_run"))


def reconcile_snapshot_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily comparison written as a dated CSV snapshot and read back as text."""
    base = _workspace(spark, "reconcile_snapshot_csv")
    summary = job.run(spark, Tables(spark, base_dir), DAILY, _now(), base).first()
    return read_snapshot(spark, summary.location, reconcile_comparison(spark, base_dir).columns)


def summary_run_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two daily runs (run dates 2024-03-01 and 2024-04-01) filed in one run log, read back."""
    base = _workspace(spark, "summary_run_log")
    tables = Tables(spark, base_dir)
    first_ts = _now()
    for as_of, run_ts in ((dt.date(2024, 3, 1), first_ts), (DAILY_AS_OF, first_ts + dt.timedelta(seconds=1))):
        cfg = ReconcileConfig.trailing(DAILY.site_id, DAILY.company_group_id, as_of)
        job.run(spark, tables, cfg, run_ts, base)
    return read_log(spark, f"{base}/run_log")


def reconcile_daily_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the daily job reported on each run date from 2024-02-01 to 2024-04-01, logged per run date."""
    log = f"{_workspace(spark, 'reconcile_daily_history')}/run_log"
    return job.backfill(Tables(spark, base_dir), DAILY, dt.date(2024, 2, 1), DAILY_AS_OF, _now(), log)


def late_data_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date of the daily window: rows and mismatches as seen on the run date and on final data."""
    return job.late_data_effect(Tables(spark, base_dir), DAILY, dt.datetime.combine(DAILY_AS_OF, dt.time()))


# --- breakdowns of the comparison -------------------------------------------------------------

def mismatch_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.by_date(reconcile_comparison(spark, base_dir))


def mismatch_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.by_channel(reconcile_comparison(spark, base_dir))


def top_hotels_by_revenue_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.top_gaps(reconcile_comparison(spark, base_dir), 20)


def one_sided_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.one_sided(reconcile_comparison(spark, base_dir))


def brand_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.brand_conflicts(reconcile_comparison(spark, base_dir))


def repeated_keys_per_side(spark: SparkSession, base_dir: str) -> DataFrame:
    left, right = _sides(spark, base_dir)
    return analysis.repeated_keys(left, "left").unionByName(analysis.repeated_keys(right, "right"))


def daily_totals_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.daily_totals(*_sides(spark, base_dir))


def feed_unknown_hotels(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.unknown_hotels(feed_prepared(spark, base_dir), Tables(spark, base_dir).hotels)


def approx_distinct_hotels_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.distinct_hotels_per_day(*_sides(spark, base_dir))


def approx_revenue_gap_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.gap_quantiles(reconcile_comparison(spark, base_dir))


def comparison_audit_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.audit_sample(reconcile_comparison(spark, base_dir), 0.01, seed=7)


def reconcile_chosen_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily comparison with consumed revenue as a fourth metric."""
    return compare.comparison(Tables(spark, base_dir), replace(DAILY, metrics=(*METRICS, "consumedRevenue")))


def key_repair_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values that keep feed and warehouse rows with equal metrics apart."""
    return diagnosis.near_keys(reconcile_comparison(spark, base_dir))


def reconcile_repaired(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The daily comparison after rewriting feed labels and codes that the data proves wrong.

    The rewrites are written to the folder ``output``.
    """
    left, right = _sides(spark, base_dir)
    rewrites = diagnosis.accepted_rewrites(diagnosis.near_keys(reconcile(left, right)), right)
    path = f"{_workspace(spark, 'reconcile_repaired', output)}/rewrites"
    rewrites.write.mode("overwrite").parquet(path)
    return reconcile(diagnosis.rewritten(left, spark.read.schema(rewrites.schema).parquet(path)), right)


def mismatch_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The data fault behind each mismatching key of the daily comparison."""
    return diagnosis.causes(Tables(spark, base_dir), DAILY)


def mismatch_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The broadest combinations of key values in which at least half of 20 or more rows mismatch."""
    return diagnosis.bad_segments(reconcile_comparison(spark, base_dir))


def run_message_outbox(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The nightly job of 2024-04-01 for every tenant, with one message each in an outbox."""
    tables = Tables(spark, base_dir)
    return outbox.run_with_messages(tables, outbox.tenants(tables.report_specs, DAILY_AS_OF),
                                    dt.datetime(2024, 4, 1, 6), _workspace(spark, "run_message_outbox", output))


# --- warehouse and feed data quality ----------------------------------------------------------

def star_join(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return join_star(t.hotel_facts, t.hotels, t.channels, t.sub_channels).select(
        *t.hotel_facts.columns, "hotelCode", "countryCode", "hotelAttributes", "channelName", "subChannelName")


def dropped_by_star_join(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.dropped_by_star_join(t.hotel_facts, t.hotels, t.channels, t.sub_channels)


def sub_channel_owner_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.sub_channel_owner_conflicts(t.hotel_facts, t.sub_channels)


def heavy_hitter_hotels(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.heavy_hitters(Tables(spark, base_dir).hotel_facts)


def feed_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_rows(Tables(spark, base_dir).feed_rows)


def fact_duplicate_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_rows(Tables(spark, base_dir).hotel_facts)


def late_fact_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.late_facts(Tables(spark, base_dir).hotel_facts, 3)


def late_feed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.late_feed(Tables(spark, base_dir).feed_rows, 3)


def feed_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.coverage_gaps(Tables(spark, base_dir).feed_rows, *DATA_SPAN)


def hotel_attribute_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.attribute_quality(Tables(spark, base_dir).hotels)


def hotel_brand_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.brand_attributes(Tables(spark, base_dir).hotels)


def label_canonical_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.label_map(Tables(spark, base_dir).feed_rows)


def hotel_code_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.code_variants(t.feed_rows, t.hotels)


def metric_parse_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.metric_parse_audit(Tables(spark, base_dir).feed_rows)


def warehouse_extended_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The warehouse report also grouped by funding source, weekend flag, market and strMarket."""
    t = Tables(spark, base_dir)
    weekend = F.when(F.dayofweek("date").isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday"))
    report = warehouse_report(
        t.hotel_facts, t.hotels, t.channels, t.sub_channels, DAILY.company_group_id, DAILY.start, DAILY.end,
        DAILY.warehouse_countries,
        extra_fact_keys={"fundingSource": F.col("fundingSource"), "weekend": weekend},
        extra_hotel_keys={"market": json_scalar("hotelAttributes", "$.enterprise.market"),
                          "strMarket": json_scalar("hotelAttributes", "$.enterprise.strMarket")})
    return report.select("date", "channelName", "subChannelName", "hotelCode", "brand", "fundingSource", "weekend",
                         "market", "strMarket", "bookings", "roomNights", "revenue", "consumedRevenue")


# --- report specs -----------------------------------------------------------------------------

def spec_filter_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return specs.spec_check(Tables(spark, base_dir).report_specs)


def spec_source_names(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return specs.source_names(t.report_specs, t.field_aliases)


def report_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    return specs.slices(Tables(spark, base_dir).report_specs, 7)


def report_query_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spec 1 evaluated on the landed feed instead of the remote service."""
    t = Tables(spark, base_dir)
    spec = t.report_specs.where(F.col("spec_id") == 1).first()
    cfg = specs.spec_config(spec)
    return specs.report_query(t.feed_rows, spec.site_id, list(spec.fields), list(spec.dimensions),
                              cfg.feed_filters, cfg.start, cfg.end)


def warehouse_report_by_spec(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return specs.warehouse_report_by_spec(t.hotel_facts, t.hotels, t.channels, t.sub_channels, t.report_specs)


def reconcile_all_specs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return specs.reconcile_specs(t, t.report_specs)


def adaptive_slice_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adaptive slicing of site 4101's first quarter, aiming at 100,000 rows per request."""
    start, end = DATA_SPAN
    counts = specs.daily_row_counts(Tables(spark, base_dir).feed_rows, DAILY.site_id, start, end)
    plan = specs.adaptive_slices(counts, start, end, 100_000)
    return spark.createDataFrame(plan, "slice_index int, slice_start date, slice_end date, row_count bigint")


# --- stored report responses ------------------------------------------------------------------

def payload_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.payload_status(Tables(spark, base_dir).report_responses)


def payload_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return payloads.payload_decode(t.report_responses, t.field_aliases)


def payload_header_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return payloads.header_aliases(t.report_responses, t.field_aliases)


def payload_shape_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.shape_errors(Tables(spark, base_dir).report_responses)


def response_error_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.error_rates(Tables(spark, base_dir).report_responses)


def payload_ingest(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Land all stored responses into a clean feed table with quarantine; the clean table read back.

    This job and those below write to the folder ``output`` and resume there when called again.
    """
    t = Tables(spark, base_dir)
    store = CommitLog(spark, _workspace(spark, "payload_ingest", output))
    ingest_plan.ingest(t.report_responses, t.field_aliases, store, CommitLog.new_run())
    return ingest_plan.landed(store)


def report_current_days(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The current report: each day's rows from the latest stored response that covers it."""
    t = Tables(spark, base_dir)
    return current.update_current_report(t.report_responses, t.field_aliases,
                                         CommitLog(spark, _workspace(spark, "report_current_days", output)))


# --- the reporting service --------------------------------------------------------------------

def report_http_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every report request with its rows or its status, answered from recorded exchanges."""
    t = Tables(spark, base_dir)
    return read_reports(t.report_requests, t.field_aliases, recorded_transport(t.report_exchanges))


def reconcile_from_service(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Ask the service for every report request and compare each answer with the warehouse."""
    t = Tables(spark, base_dir)
    return service.run_from_service(t, t.report_requests, recorded_transport(t.report_exchanges), DAILY, _now(),
                                    _workspace(spark, "reconcile_from_service", output))


def report_range_fetch(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Long ranges read from the service slice by slice, with each day taken from one slice."""
    t = Tables(spark, base_dir)
    return service.read_sliced(t.report_requests, t.field_aliases, recorded_transport(t.report_exchanges),
                               _workspace(spark, "report_range_fetch", output))


# --- streaming --------------------------------------------------------------------------------

def streaming_fact_totals(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Running fact totals maintained from a stream of loads; the totals so far read back."""
    return runner.run_sums(stream_table(spark, base_dir, "hotel_facts"),
                           _workspace(spark, "streaming_fact_totals", output), "fact_totals",
                           sfacts.fact_totals, sfacts.FACT_KEYS)


def streaming_on_time_totals(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Per tenant and day, totals of loads within a week of their day; later loads counted as dropped."""
    return runner.run_sums(stream_table(spark, base_dir, "hotel_facts"),
                           _workspace(spark, "streaming_on_time_totals", output), "on_time_totals",
                           sfacts.on_time_totals, sfacts.DAY_KEYS)


def streaming_late_fact_alerts(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Alerts for facts loaded more than three days late, appended exactly once to an alert sink."""
    base = _workspace(spark, "streaming_late_fact_alerts", output)
    alerts = sfacts.late_alerts(stream_table(spark, base_dir, "hotel_facts"), 3)
    runner.run_available(alerts, f"{base}/checkpoint", "late_fact_alerts", "append", path=f"{base}/alerts")
    return spark.read.schema(alerts.schema).parquet(f"{base}/alerts")


def streaming_feed_daily_totals(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Running per-site, per-day totals of landed report rows and their readable revenue."""
    return runner.run_sums(stream_table(spark, base_dir, "feed_rows"),
                           _workspace(spark, "streaming_feed_daily_totals", output), "feed_daily_totals",
                           sfeed.feed_daily_totals, ("site_id", "report_date"))


def streaming_payload_ingest(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Stored responses landed continuously with the batch ingest's validation and quarantine."""
    base = _workspace(spark, "streaming_payload_ingest", output)
    store = CommitLog(spark, f"{base}/out")
    aliases = Tables(spark, base_dir).field_aliases
    runner.run_available(stream_table(spark, base_dir, "report_responses"), f"{base}/checkpoint", "payload_ingest",
                         "append", sfeed.ingest_batches(aliases, store))
    return ingest_plan.landed(store)


# --- incremental maintenance ------------------------------------------------------------------

def warehouse_daily_merge(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """A warehouse aggregate kept current by merging each load day's facts into it."""
    return incremental.merge_warehouse(Tables(spark, base_dir), _workspace(spark, "warehouse_daily_merge", output))


def feed_daily_merge(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """A cleaned feed aggregate kept current by merging each fetch day's rows into it."""
    # no channel has this name, so none is excluded
    cleaning = ReconcileConfig(0, 0, DAILY.start, DAILY.end, excluded_channel="\u0000")
    return incremental.merge_feed(Tables(spark, base_dir), _workspace(spark, "feed_daily_merge", output), cleaning)


def comparison_upsert(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """A date-partitioned comparison of the whole span where each arrival day replaces only the dates
    that its feed rows and fact loads touch."""
    return incremental.upsert_comparison(Tables(spark, base_dir), DAILY.with_window(*DATA_SPAN),
                                         _workspace(spark, "comparison_upsert", output))


def mismatch_lifecycle(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The mismatches of the daily runs from 2024-02-01 to 2024-04-01: when they opened and whether they healed."""
    store = CommitLog(spark, _workspace(spark, "mismatch_lifecycle", output))
    return ledger.update_ledger(Tables(spark, base_dir), DAILY, store, dt.date(2024, 2, 1), DAILY_AS_OF)


# --- learned checks ---------------------------------------------------------------------------

def mismatch_anomaly_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged hotel-days of the daily comparison ranked by how unusual their revenue gap is."""
    from twinledger.operators.learning import anomaly_scores
    return anomaly_scores(reconcile_comparison(spark, base_dir))


def brand_spelling_matcher(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proposed mapping from feed brand spellings to warehouse brands, learned from shared hotels."""
    from twinledger.operators.learning import brand_spelling_map
    t = Tables(spark, base_dir)
    return brand_spelling_map(t.feed_rows, t.hotels)
