"""Every job of the library bound to a folder of Parquet tables.

Each function takes a ``SparkSession`` and the folder that holds the tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that write (staging, loads,
layouts, streams) put their files in a fresh folder below the session's checkpoint folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import incremental as INC
from barlake.operators import loads as LD
from barlake.operators import market as MK
from barlake.operators import payloads as PL
from barlake.operators import quality as Q
from barlake.operators import runs as RN
from barlake.operators import stage as ST
from barlake.operators import table as TBL
from barlake.operators import times as TI
from barlake.operators import universe as UV
from barlake.plans import backfill as BF
from barlake.plans import fetching as FT
from barlake.plans import layout as LY
from barlake.plans import loading as LOAD
from barlake.plans import publishing as PB
from barlake.plans import refresh as RF
from barlake.plans import staging as SG
from barlake.plans import upkeep as UP
from barlake.plans import validation as VL
from barlake.session import fresh_folder, read_table, scalar
from barlake.sinks import table as TB
from barlake.sources.recorded import recorded_api
from barlake.streaming import jobs as SJ
from barlake.streaming import table_stream

# Major tickers a universe is expected to hold, the default list ``expected_tickers`` checks.
EXPECTED_TICKERS = ["AAPL", "MSFT", "GOOGL", "AMZN", "TSLA"]


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# ----------------------------------------------------------------------------- sources


def universe_scan(spark, folder):
    return UV.universe_scan(_t(spark, folder, "ticker_universe"))


def payload_parse(spark, folder):
    return PL.payload_parse(_t(spark, folder, "api_responses"))


def payload_gate(spark, folder):
    return PL.payload_gate(_t(spark, folder, "api_responses"))


def bar_normalize(spark, folder):
    return PL.bar_normalize(_t(spark, folder, "api_responses"))


def parquet_scan(spark, folder, prefix: str = ""):
    return ST.parquet_scan(_t(spark, folder, "staged_bars"), prefix)


def file_inventory(spark, folder):
    return ST.file_inventory(_t(spark, folder, "stage_objects"))


# ----------------------------------------------------------------------------- payloads


def month_guard(spark, folder):
    return ST.month_guard(_t(spark, folder, "staged_bars"))


def month_ranges(spark, folder):
    return PL.month_ranges(_t(spark, folder, "api_responses"))


def request_failures(spark, folder):
    return PL.request_failures(_t(spark, folder, "api_responses"))


def latest_feed_bars(spark, folder):
    return PL.latest_feed_bars(_t(spark, folder, "api_responses"))


def union_chunks(spark, folder):
    return PL.union_chunks(_t(spark, folder, "api_responses"))


# ----------------------------------------------------------------------------- universe


def request_grid(spark, folder):
    return UV.request_grid(_t(spark, folder, "ticker_universe"))


def expected_tickers(spark, folder, expected=None):
    wanted = EXPECTED_TICKERS if expected is None else expected
    return UV.expected_tickers(_t(spark, folder, "ticker_universe"), wanted)


def sector_counts(spark, folder):
    return UV.sector_counts(_t(spark, folder, "ticker_universe"))


def request_estimate(spark, folder):
    return UV.request_estimate(_t(spark, folder, "ticker_universe"))


# ----------------------------------------------------------------------------- incremental


def high_water_mark(spark, folder):
    return INC.high_water_mark(_t(spark, folder, "daily_bars"))


def incremental_ranges(spark, folder, as_of=INC.DEFAULT_AS_OF):
    return INC.incremental_ranges(_t(spark, folder, "ticker_universe"),
                                  _t(spark, folder, "daily_bars"), as_of)


def incremental_bars(spark, folder, as_of=INC.DEFAULT_AS_OF):
    ranges = INC.incremental_ranges(_t(spark, folder, "ticker_universe"),
                                    _t(spark, folder, "daily_bars"), as_of)
    feed = PL.bar_normalize(_t(spark, folder, "api_responses"))
    return INC.in_ranges(feed, ranges)


def ticker_lag(spark, folder, as_of=INC.DEFAULT_AS_OF):
    return INC.ticker_lag(_t(spark, folder, "ticker_universe"), _t(spark, folder, "daily_bars"),
                          _t(spark, folder, "market_holidays"), as_of)


def derived_incremental_ranges(spark, folder):
    """Incremental ranges on stand-in bars derived from the supplier and lineitem tables."""
    from barlake.plans.standin import standin_ranges

    return standin_ranges(_t(spark, folder, "lineitem"), _t(spark, folder, "supplier"))


# ----------------------------------------------------------------------------- table reports


def table_stats(spark, folder):
    return TBL.table_stats(_t(spark, folder, "daily_bars"))


def approx_table_stats(spark, folder):
    return TBL.approx_table_stats(_t(spark, folder, "daily_bars"))


def ticker_counts(spark, folder):
    return TBL.ticker_counts(_t(spark, folder, "daily_bars"))


def split_by_month(spark, folder):
    return TBL.split_by_month(_t(spark, folder, "daily_bars"))


def split_by_year(spark, folder):
    return TBL.split_by_year(_t(spark, folder, "daily_bars"))


def range_volume_stats(spark, folder):
    return TBL.range_volume_stats(_t(spark, folder, "daily_bars"))


def bar_rules(spark, folder):
    return TBL.bar_rules(_t(spark, folder, "daily_bars"))


def duplicate_bars(spark, folder):
    return TBL.duplicate_bars(_t(spark, folder, "daily_bars"))


def preview_rows(spark, folder, n: int = 10):
    return TBL.preview_rows(_t(spark, folder, "daily_bars"), n)


def sort_bars(spark, folder):
    return TBL.sort_bars(_t(spark, folder, "daily_bars"))


def date_gaps(spark, folder):
    return TBL.date_gaps(_t(spark, folder, "daily_bars"), _t(spark, folder, "market_holidays"))


def gap_fill_requests(spark, folder):
    return TBL.gap_fill_requests(_t(spark, folder, "daily_bars"),
                                 _t(spark, folder, "market_holidays"))


def schema_enforce(spark, folder):
    return ST.schema_enforce(_t(spark, folder, "staged_bars"))


def bar_timestamp(spark, folder):
    return TI.bar_timestamps(_t(spark, folder, "api_responses"))


def trade_date(spark, folder):
    return TI.trade_dates(_t(spark, folder, "api_responses"))


def last_complete_day(spark, folder):
    return TI.last_complete_days(_t(spark, folder, "api_responses"))


def lookback_window(spark, folder):
    return TI.lookback_windows(_t(spark, folder, "api_responses"))


def file_name(spark, folder, layout: str = "monthly"):
    return ST.file_name(_t(spark, folder, "daily_bars"), layout)


# ----------------------------------------------------------------------------- stage reports


def file_name_parse(spark, folder):
    return ST.file_name_parse(_t(spark, folder, "stage_objects"))


def distinct_tickers(spark, folder):
    return ST.distinct_tickers(_t(spark, folder, "stage_objects"))


def latest_tickers(spark, folder):
    return ST.latest_tickers(_t(spark, folder, "stage_objects"))


def unreadable_objects(spark, folder):
    return ST.unreadable_objects(_t(spark, folder, "stage_objects"), _t(spark, folder, "file_footers"))


def stage_redundancy(spark, folder):
    return ST.stage_redundancy(_t(spark, folder, "staged_bars"))


def file_profile(spark, folder):
    return ST.file_profile(_t(spark, folder, "staged_bars"))


def describe_bars(spark, folder):
    return ST.describe_bars(_t(spark, folder, "staged_bars"))


def approx_describe_bars(spark, folder):
    return ST.approx_describe_bars(_t(spark, folder, "staged_bars"))


def heavy_tickers(spark, folder, k: int = 10):
    return ST.heavy_tickers(_t(spark, folder, "staged_bars"), k)


def basis_drift(spark, folder):
    return ST.basis_drift(_t(spark, folder, "staged_bars"))


def stage_table_reconcile(spark, folder):
    return ST.stage_table_reconcile(_t(spark, folder, "staged_bars"), _t(spark, folder, "daily_bars"))


def table_conform(spark, folder):
    return LD.table_conform(_t(spark, folder, "staged_bars"))


def ingest_progress(spark, folder, periods: int = 18):
    return RN.ingest_progress(_t(spark, folder, "ticker_universe"), _t(spark, folder, "stage_objects"),
                              periods)


# ----------------------------------------------------------------------------- market


def _published(spark, folder):
    return MK.published_bars(_t(spark, folder, "stage_objects"), _t(spark, folder, "file_footers"),
                             _t(spark, folder, "staged_bars"))


def daily_returns(spark, folder):
    return MK.daily_returns(_published(spark, folder))


def risk_report(spark, folder):
    return MK.risk_report(daily_returns(spark, folder))


def ticker_split_events(spark, folder, min_jump=MK.SPLIT_JUMP):
    return MK.ticker_split_events(_t(spark, folder, "daily_bars"), min_jump)


def period_bars(spark, folder, period: str = "month"):
    return MK.period_bars(_published(spark, folder), period)


def unusual_bars(spark, folder):
    bars = _published(spark, folder)
    return MK.unusual_bars(bars, MK.daily_returns(bars))


def crossover_backtest(spark, folder, fast: int = 50, slow: int = 200):
    bars = _published(spark, folder)
    return MK.crossover_backtest(bars, MK.daily_returns(bars), fast, slow)


def sector_leaders(spark, folder, n: int = 10):
    return MK.sector_leaders(_t(spark, folder, "ticker_universe"), n)


def sector_index(spark, folder):
    return MK.sector_index(_t(spark, folder, "ticker_universe"), daily_returns(spark, folder))


def leader_correlation(spark, folder, n: int = 10):
    return MK.leader_correlation(_t(spark, folder, "ticker_universe"), daily_returns(spark, folder), n)


def leader_sheet(spark, folder, n: int = 10):
    bars = _published(spark, folder)
    return MK.leader_sheet(_t(spark, folder, "ticker_universe"), bars, MK.daily_returns(bars), n)


# ----------------------------------------------------------------------------- quality


def recent_files(spark, folder, as_of=Q.DEFAULT_AS_OF):
    return Q.recent_files(_t(spark, folder, "stage_objects"), as_of)


def current_period_files(spark, folder, as_of=dt.date(2025, 9, 13)):
    return Q.current_period_files(_t(spark, folder, "stage_objects"), as_of)


def sample_files(spark, folder, sample_count=Q.DEFAULT_SAMPLE):
    return Q.sample_files(_t(spark, folder, "stage_objects"), sample_count)


def stage_check(spark, folder, as_of=Q.DEFAULT_AS_OF):
    return Q.stage_check(_t(spark, folder, "stage_objects"), as_of)


def format_check(spark, folder, sample_count=Q.DEFAULT_SAMPLE):
    return Q.format_check(_t(spark, folder, "stage_objects"), _t(spark, folder, "file_footers"),
                          sample_count)


def freshness_check(spark, folder, as_of=Q.DEFAULT_AS_OF):
    return Q.freshness_check(_t(spark, folder, "stage_objects"), as_of)


def quality_rollup(spark, folder, as_of=Q.DEFAULT_AS_OF):
    return Q.quality_rollup(_t(spark, folder, "stage_objects"), _t(spark, folder, "file_footers"),
                            as_of)


def stage_verification(spark, folder, as_of=Q.DEFAULT_AS_OF):
    return Q.stage_verification(_t(spark, folder, "stage_objects"),
                                _t(spark, folder, "file_footers"), as_of)


# ----------------------------------------------------------------------------- runs and logs


def ticker_outcome(spark, folder, rule: str = "produced"):
    return RN.ticker_outcome(_t(spark, folder, "api_responses"), rule)


def run_summary(spark, folder):
    return RN.run_summary(_t(spark, folder, "api_responses"))


def run_verdict(spark, folder, as_of=Q.DEFAULT_AS_OF):
    """Per run: verification's verdict (computed once) against ingestion's own outcome."""
    verification = scalar(
        Q.quality_rollup(_t(spark, folder, "stage_objects"), _t(spark, folder, "file_footers"),
                         as_of).select("overall")
    )
    return RN.run_verdict(RN.run_summary(_t(spark, folder, "api_responses")), verification)


def log_parse(spark, folder):
    return RN.log_parse(_t(spark, folder, "run_logs"))


def log_run_stats(spark, folder):
    return RN.log_run_stats(_t(spark, folder, "run_logs"))


def run_eta(spark, folder):
    return RN.run_eta(_t(spark, folder, "run_logs"))


def run_report(spark, folder):
    return RN.run_report(_t(spark, folder, "run_logs"))


# ----------------------------------------------------------------------------- ledger


def unloaded_files(spark, folder):
    return LD.unloaded_files(_t(spark, folder, "stage_objects"), _t(spark, folder, "load_results"))


def load_totals(spark, folder):
    return LD.load_totals(_t(spark, folder, "load_runs"), _t(spark, folder, "load_results"))


def load_report(spark, folder):
    return LD.load_report(_t(spark, folder, "load_results"), _t(spark, folder, "load_runs"))


def load_compare(spark, folder, target: str = "DAILY_BARS_LOADTEST"):
    return LD.load_compare(_t(spark, folder, "load_runs"), _t(spark, folder, "load_results"), target)


def load_latency(spark, folder):
    return LD.load_latency(_t(spark, folder, "stage_objects"), _t(spark, folder, "load_results"),
                           _t(spark, folder, "load_runs"))


def load_failures(spark, folder):
    return LD.load_failures(_t(spark, folder, "load_results"), _t(spark, folder, "load_runs"))


def table_as_of(spark, folder, as_of=dt.datetime(2025, 6, 30)):
    return LD.table_as_of(_t(spark, folder, "load_runs"), _t(spark, folder, "load_results"),
                          _t(spark, folder, "staged_bars"), as_of)


def ledger_audit(spark, folder):
    return LD.ledger_audit(_t(spark, folder, "load_results"), _t(spark, folder, "staged_bars"),
                           _t(spark, folder, "daily_bars"))


def purge_manifest(spark, folder, only_loaded: bool = False):
    return LD.purge_manifest(_t(spark, folder, "stage_objects"), _t(spark, folder, "load_results"),
                             only_loaded)


# ----------------------------------------------------------------------------- writers and jobs


def _run_id(responses: DataFrame, run_id):
    return run_id if run_id is not None else PL.default_run_id(responses)


def backfill(spark, folder, run_id=None):
    """Stage one run's bars as monthly files (earliest run by default); rows read back."""
    responses = _t(spark, folder, "api_responses")
    result = BF.backfill(responses, _run_id(responses, run_id), fresh_folder(spark, "stage"))
    return result.rows


def write_monthly(spark, folder, run_id=None, nested: bool = False):
    """Stage one run's bars as one file per ticker and month, flat or in ticker folders."""
    responses = _t(spark, folder, "api_responses")
    bars = PL.run_bars(responses, _run_id(responses, run_id))
    run = SG.stage(bars, fresh_folder(spark, "stage"), layout="nested" if nested else "monthly")
    return SG.read_back(run)


def write_yearly(spark, folder, run_id=None):
    """Stage one run's bars as one file per ticker and calendar year."""
    responses = _t(spark, folder, "api_responses")
    bars = PL.run_bars(responses, _run_id(responses, run_id))
    return SG.read_back(SG.stage(bars, fresh_folder(spark, "stage"), layout="yearly"))


def write_per_ticker(spark, folder, run_id=None, label: str = "2023_2025"):
    """Stage one run's bars as one date-sorted file per ticker, with each row's position."""
    responses = _t(spark, folder, "api_responses")
    bars = PL.run_bars(responses, _run_id(responses, run_id))
    run = SG.stage(bars, fresh_folder(spark, "stage"), layout="consolidated", label=label)
    return SG.read_back(run, with_position=True)


def write_increment(spark, folder, run_id=None):
    """Stage one run's bars as new first-to-last-date files per ticker-month, never overwriting."""
    responses = _t(spark, folder, "api_responses")
    bars = PL.run_bars(responses, _run_id(responses, run_id))
    run = SG.stage(bars, fresh_folder(spark, "stage"), layout="range", mode="create")
    return SG.read_back(run)


def table_layout(spark, folder):
    """Store the bar table by year and month, clustered by ticker and date; summary read back."""
    return LY.table_layout(_t(spark, folder, "daily_bars"), fresh_folder(spark, "layout"))


def bulk_load(spark, folder, force: bool = False, work=None):
    """Load the staged objects the ledger has not loaded; the per-file report of this load.

    With ``work`` its table and ledger go on from the last run.
    """
    work = work or fresh_folder(spark, "load")
    result = LOAD.bulk_load(
        _t(spark, folder, "stage_objects"), _t(spark, folder, "file_footers"),
        _t(spark, folder, "staged_bars"),
        _t(spark, folder, "load_results").unionByName(TB.read_ledger(spark, f"{work}/ledger")),
        f"{work}/table", f"{work}/ledger", force=force,
    )
    return result.report


def load_by_name(spark, folder):
    """Append the staged objects not yet loaded, columns matched by exact name; rows appended."""
    work = fresh_folder(spark, "load-by-name")
    result = LOAD.bulk_load(
        _t(spark, folder, "stage_objects"), _t(spark, folder, "file_footers"),
        _t(spark, folder, "staged_bars"), _t(spark, folder, "load_results"),
        f"{work}/table", f"{work}/ledger",
    )
    return result.rows


def truncate_reload(spark, folder):
    """Empty a bar table and its ledger and load every staged object; the table afterwards."""
    work = fresh_folder(spark, "reload")
    result = LOAD.truncate_reload(
        _t(spark, folder, "stage_objects"), _t(spark, folder, "file_footers"),
        _t(spark, folder, "staged_bars"), f"{work}/table", f"{work}/ledger",
    )
    return result.rows


def incremental_refresh(spark, folder, as_of=INC.DEFAULT_AS_OF):
    """Stage, load and verify the bars each ticker is missing; the rows appended."""
    work = fresh_folder(spark, "refresh")
    result = RF.incremental_refresh(
        _t(spark, folder, "ticker_universe"), _t(spark, folder, "daily_bars"),
        _t(spark, folder, "api_responses"), as_of,
        f"{work}/stage", f"{work}/table", f"{work}/ledger",
    )
    return result.rows


def weekly_catchup(spark, folder, first=dt.date(2025, 8, 16), last=dt.date(2025, 9, 13)):
    """Refresh once per Saturday, each run seeing the last one's rows; all rows appended."""
    return RF.weekly_catchup(
        _t(spark, folder, "ticker_universe"), _t(spark, folder, "daily_bars"),
        _t(spark, folder, "api_responses"), first, last, fresh_folder(spark, "catchup"),
    )


def fetch_run(spark, folder, as_of=INC.DEFAULT_AS_OF, work=None) -> FT.FetchResult:
    """Fetch what is missing, with the recorded responses as the API.

    ``work`` keeps stage, table and ledger; a later run with the same folder asks only for what is
    still missing. Without it the run starts from the stored bars alone.
    """
    api = recorded_api(PL.latest_feed_bars(_t(spark, folder, "api_responses")))
    return FT.fetch_missing(_t(spark, folder, "ticker_universe"), _t(spark, folder, "market_holidays"), api,
                            work or fresh_folder(spark, "fetch"), as_of, _t(spark, folder, "daily_bars"))


def fetch_missing(spark, folder, as_of=INC.DEFAULT_AS_OF, work=None):
    """Fetch, stage and load every range a ticker lacks; one row per request."""
    return fetch_run(spark, folder, as_of, work).report


def _kept_table(spark, folder, work) -> tuple[str, str]:
    """Table and ledger kept in ``work``; a new table starts with the stored bars."""
    table, ledger = f"{work}/table", f"{work}/ledger"
    if TB.live_loads(spark, ledger).isEmpty():
        TB.append(_t(spark, folder, "daily_bars"), table, ledger)
    return table, ledger


def split_reload(spark, folder, work=None):
    """Refetch the history of tickers with a split and replace their rows; the table afterwards."""
    work = work or fresh_folder(spark, "split-reload")
    table, ledger = _kept_table(spark, folder, work)
    api = recorded_api(PL.latest_feed_bars(_t(spark, folder, "api_responses")))
    FT.split_reload(spark, api, table, ledger, work)
    return TB.read_loads(spark, table, ledger)


def validate_history(spark, folder, work=None):
    """Compare every stored bar with the newest responses and correct the table; one row per finding."""
    work = work or fresh_folder(spark, "validation")
    return VL.validate_history(_t(spark, folder, "api_responses"), *_kept_table(spark, folder, work), work)


def repair_stage(spark, folder, work=None):
    """Rewrite the staged files that the loader rejects but that can be mended; their rows."""
    return UP.repair_stage(_t(spark, folder, "stage_objects"), _t(spark, folder, "file_footers"),
                           _t(spark, folder, "staged_bars"), f"{work or fresh_folder(spark, 'repair')}/stage").rows


def compact_stage(spark, folder, work=None):
    """Merge the staged files into one per ticker, without exact repeats; the merged files' rows."""
    work = work or fresh_folder(spark, "compaction")
    return UP.compact_stage(
        _t(spark, folder, "stage_objects"), _t(spark, folder, "file_footers"), _t(spark, folder, "staged_bars"),
        _t(spark, folder, "load_results").unionByName(TB.read_ledger(spark, f"{work}/ledger")),
        f"{work}/stage", f"{work}/table", f"{work}/ledger").rows


def publish_bars(spark, folder, work=None):
    """Publish one valid, current bar per ticker and trading day; the published table read back."""
    root = work or fresh_folder(spark, "published")
    PB.publish_bars(_t(spark, folder, "stage_objects"), _t(spark, folder, "file_footers"),
                    _t(spark, folder, "staged_bars"), root)
    return PB.read_published(spark, root)


# ----------------------------------------------------------------------------- streams


def stream_load(spark, folder):
    """Load the stage listing as a file stream, each object once; the table it builds."""
    work = fresh_folder(spark, "stream-load")
    listing = _t(spark, folder, "stage_objects")
    SJ.stream_load(
        table_stream(spark, folder, "stage_objects", listing.schema),
        _t(spark, folder, "file_footers"), _t(spark, folder, "staged_bars"),
        f"{work}/table", f"{work}/ledger", f"{work}/checkpoint",
    )
    from barlake.sinks.table import read_loads

    return read_loads(spark, f"{work}/table", f"{work}/ledger")


def stream_payload_bars(spark, folder):
    """Parse landed responses as a stream, each request once; the bars it produced."""
    work = fresh_folder(spark, "stream-payloads")
    responses = _t(spark, folder, "api_responses")
    SJ.stream_payload_bars(
        table_stream(spark, folder, "api_responses", responses.schema), f"{work}/out",
        f"{work}/checkpoint",
    )
    return SJ.read_payload_bars(spark, f"{work}/out")


def stream_run_stats(spark, folder):
    """Keep per-run log counters current as lines stream in; the latest row per run."""
    work = fresh_folder(spark, "stream-runs")
    logs = _t(spark, folder, "run_logs")
    SJ.stream_run_stats(table_stream(spark, folder, "run_logs", logs.schema), f"{work}/out",
                        f"{work}/checkpoint")
    return SJ.latest_rows(spark, f"{work}/out", "run_id", SJ.RUN_STATS_SCHEMA)


def stream_stage_progress(spark, folder):
    """Keep files per ticker current as objects stream in; the latest row per ticker."""
    work = fresh_folder(spark, "stream-stage")
    listing = _t(spark, folder, "stage_objects")
    SJ.stream_stage_progress(table_stream(spark, folder, "stage_objects", listing.schema),
                             f"{work}/out", f"{work}/checkpoint")
    return SJ.latest_rows(spark, f"{work}/out", "ticker", SJ.STAGE_PROGRESS_SCHEMA)


def trade_date_boundaries(spark, folder):
    """Exchange-date conversion checked on intraday instants taken from ``events.ts``."""
    from barlake.operators.boundaries import trade_date_boundaries as tdb

    return tdb(_t(spark, folder, "events"))

