"""Ingestion runs: per-ticker outcomes, run summaries, verdicts, and figures read from run logs.

Logs are the ``run_logs`` table (run id, line number, line text). Per-run figures are
aggregates keyed by run id that pick lines by line number with ``max_by``/``min_by``, so the
order in which lines were stored or arrive does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import logs as L
from barlake.operators.payloads import LABELLED_REQUESTS_CTE, labelled
from barlake.operators.quality import QUALITY_ROLLUP_SQL
from barlake.operators.stage import file_name_parse
from barlake.operators.universe import universe_tickers
from barlake.schema import ERROR, FAILED, OK

RULES = ("produced", "requested", "any")

# How many trailing lines a failed run's report keeps.
TAIL_LINES = 20


def ticker_outcome(responses: DataFrame, rule: str = "produced") -> DataFrame:
    """Per run and requested ticker: requests, OK requests and success under ``rule``.

    ``requested`` needs every request OK; ``produced`` and ``any`` need at least one.
    """
    if rule not in RULES:
        raise ValueError(f"unknown rule {rule!r}; expected one of {RULES}")
    per = labelled(responses).groupBy("run_id", "ticker").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("label") == OK).alias("ok_requests"),
        F.count_if(F.col("label") == ERROR).alias("error_requests"),
    )
    ok = F.col("ok_requests") == F.col("requests") if rule == "requested" else F.col("ok_requests") >= 1
    return per.select("run_id", "ticker", "requests", "ok_requests", ok.alias("succeeded"))


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Per run: tickers due, succeeded, failed, rate, sorted failed list and overall outcome."""
    per_run = outcomes.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("tickers_due"),
        F.count_if(F.col("succeeded")).alias("succeeded"),
        F.count_if(~F.col("succeeded")).alias("failed"),
        F.array_join(
            F.array_sort(F.collect_list(F.when(~F.col("succeeded"), F.col("ticker")))), ", "
        ).alias("failed_tickers"),
    )
    return per_run.select(
        "run_id",
        "tickers_due",
        "succeeded",
        "failed",
        (F.col("succeeded") / F.col("tickers_due") * 100).cast("double").alias("success_rate"),
        "failed_tickers",
        F.when(F.col("failed") == 0, F.lit("ALL"))
        .when(F.col("succeeded") == 0, F.lit("NONE"))
        .otherwise(F.lit("PARTIAL"))
        .alias("outcome"),
    )


def run_summary(responses: DataFrame) -> DataFrame:
    """Per run, under the ``produced`` rule."""
    return summarize_outcomes(ticker_outcome(responses, "produced"))


def run_verdict(summary: DataFrame, verification: str) -> DataFrame:
    """Per run: the verdict from verification alone and whether ingestion disagrees.

    ``verification`` is the overall status of the stage roll-up, computed once per call.
    """
    v = F.lit(verification)
    outcome = F.col("outcome")
    disagrees = ((outcome == "ALL") & (v != "PASSED")) | ((outcome != "ALL") & (v == "PASSED"))
    return summary.select(
        "run_id",
        outcome.alias("ingest_outcome"),
        v.alias("verification"),
        F.when(v == "PASSED", F.lit(0)).when(v == "WARNING", F.lit(1)).otherwise(F.lit(2))
        .cast("int").alias("exit_code"),
        disagrees.alias("disagrees"),
    )


def log_parse(logs: DataFrame) -> DataFrame:
    """Every log line as time, level, message and the values its message carries."""
    line = F.col("line")
    base = logs.select("run_id", "line_no", "line",
                       L.line_ts(line).alias("ts"), L.line_level(line).alias("level"),
                       L.line_message(line).alias("message"))
    msg = F.col("message")
    i, n, ticker = L.progress(msg)
    start, end = L.date_range(msg)
    name, value = L.counter(msg)
    return base.select(
        "run_id", "line_no", "ts", "level", "message",
        i.alias("progress_i"), n.alias("progress_n"), ticker.alias("ticker"),
        start.alias("range_start"), end.alias("range_end"),
        name.alias("counter"), value.alias("counter_value"),
    )


def _counter_last(name: str) -> F.Column:
    hit = F.col("counter") == name
    return F.coalesce(F.max_by(F.when(hit, F.col("counter_value")), F.when(hit, F.col("line_no"))),
                      F.lit(0))


def log_run_stats(logs: DataFrame) -> DataFrame:
    """Per run: final counters, first date range, last progress line, and the log tail of
    failed runs (runs with no ``Total tickers analyzed`` counter)."""
    parsed = log_parse(logs)
    has_range = F.col("range_start").isNotNull() & F.col("range_end").isNotNull()
    has_progress = F.col("progress_i").isNotNull()
    per_run = parsed.groupBy("run_id").agg(
        *[_counter_last(c).alias(a) for c, a in L.COUNTERS.items()],
        F.min_by(
            F.when(has_range, F.concat_ws(" to ", F.date_format("range_start", "yyyy-MM-dd"),
                                          F.date_format("range_end", "yyyy-MM-dd"))),
            F.when(has_range, F.col("line_no")),
        ).alias("_range"),
        F.max_by(F.when(has_progress, F.col("message")), F.when(has_progress, F.col("line_no"))).alias(
            "last_progress"
        ),
        F.count_if(F.col("counter") == "Total tickers analyzed").alias("_totals"),
    )
    per_run = per_run.withColumn("failed_run", F.col("_totals") == 0)
    tails = failed_tails(logs, per_run.filter("failed_run").select("run_id"))
    return per_run.join(tails, on="run_id", how="left").select(
        "run_id",
        "total_tickers",
        "successful",
        "failed",
        "files_uploaded",
        F.coalesce(F.col("_range"), F.lit("Unknown")).alias("date_range"),
        "last_progress",
        "failed_run",
        F.coalesce(F.col("tail"), F.array().cast("array<string>")).alias("tail"),
    )


def failed_tails(logs: DataFrame, runs: DataFrame, n: int = TAIL_LINES, buckets: int = 64
                 ) -> DataFrame:
    """Last ``n`` lines, in line order, of each run in ``runs``.

    A two-phase top-n: lines are first spread over ``buckets`` salt buckets per run (by line
    number) and each bucket keeps its last ``n``; the last ``n`` of a run are among those
    candidates (at most ``n * buckets`` per run). No window ever holds a whole run, however
    long its log.
    """
    lines = logs.join(runs, on="run_id", how="left_semi").withColumn(
        "_salt", F.pmod(F.col("line_no"), F.lit(buckets))
    )
    by_bucket = Window.partitionBy("run_id", "_salt").orderBy(F.col("line_no").desc())
    candidates = lines.withColumn("_k", F.row_number().over(by_bucket)).filter(F.col("_k") <= n)
    by_run = Window.partitionBy("run_id").orderBy(F.col("line_no").desc())
    last = candidates.withColumn("_k", F.row_number().over(by_run)).filter(F.col("_k") <= n)
    return last.groupBy("run_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda s: s.getField("line")
        ).alias("tail")
    )


def run_report(logs: DataFrame) -> DataFrame:
    """Per run, the figures mailed after each run, scraped from its log."""
    line = F.col("line")
    ts = L.line_ts(line)
    scraped = logs.select(
        "run_id", "line_no", ts.alias("ts"),
        *[L.counter_anywhere(line, c).alias(a) for c, a in L.COUNTERS.items()],
        *[x.alias(a) for x, a in zip(L.date_range(line), ("rs", "re"))],
        line.contains("Total tickers analyzed").alias("_total_line"),
    )

    def last(col: str) -> F.Column:
        return F.coalesce(
            F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.col("line_no"))), F.lit(0)
        )

    has_range = F.col("rs").isNotNull() & F.col("re").isNotNull()
    has_ts = F.col("ts").isNotNull()
    per_run = scraped.groupBy("run_id").agg(
        *[last(a).alias(a) for a in L.COUNTERS.values()],
        F.min_by(
            F.when(has_range, F.concat_ws(" to ", F.date_format("rs", "yyyy-MM-dd"),
                                          F.date_format("re", "yyyy-MM-dd"))),
            F.when(has_range, F.col("line_no")),
        ).alias("_range"),
        F.min_by(F.col("ts"), F.when(has_ts, F.col("line_no"))).alias("_first"),
        F.max_by(F.col("ts"), F.when(has_ts, F.col("line_no"))).alias("_last"),
        F.count_if(F.col("_total_line")).alias("_totals"),
    )
    seconds = F.timestamp_diff("SECOND", F.col("_first"), F.col("_last"))
    total = F.col("total_tickers")
    return per_run.select(
        "run_id",
        total.cast("int").alias("total_tickers"),
        F.col("successful").cast("int").alias("successful_tickers"),
        F.col("failed").cast("int").alias("failed_tickers"),
        F.col("files_uploaded").cast("int").alias("files_uploaded"),
        F.coalesce(F.col("_range"), F.lit("Unknown")).alias("date_range"),
        F.coalesce(L.hms(seconds), F.lit("00:00:00")).alias("execution_time"),
        F.when(F.col("_totals") == 0, F.lit(FAILED))
        .when(F.col("failed") > 0, F.lit("PARTIAL"))
        .otherwise(F.lit("SUCCESS"))
        .alias("status"),
        F.when(total == 0, F.lit(0.0)).otherwise(F.col("successful") / total * 100).cast("double")
        .alias("success_rate"),
    )


def run_report_json(report: DataFrame) -> DataFrame:
    """One JSON document per run, as the notifier consumes it."""
    return report.select("run_id", F.to_json(F.struct(*[c for c in report.columns])).alias("json"))


def ingest_progress(universe: DataFrame, listing: DataFrame, periods: int = 18) -> DataFrame:
    """Stage coverage against the universe, in one row."""
    files = file_name_parse(listing).groupBy("ticker").agg(F.count(F.lit(1)).alias("files"))
    per = universe_tickers(universe).join(files, on="ticker", how="left")
    agg = per.agg(
        F.count(F.lit(1)).alias("universe_tickers"),
        F.count_if(F.col("files") > 0).alias("tickers_seen"),
        F.coalesce(F.sum("files"), F.lit(0)).cast("long").alias("files"),
    )
    expected = F.col("universe_tickers") * F.lit(periods)
    return agg.select(
        "universe_tickers",
        "tickers_seen",
        "files",
        expected.cast("long").alias("expected_files"),
        F.when(expected == 0, F.lit(0.0)).otherwise(F.col("files") / expected * 100).cast("double")
        .alias("pct_complete"),
    )


# ---------------------------------------------------------------------------- result SQL
# DuckDB statements of what the operators above return, over the tables registered as views.


TICKER_OUTCOME_CTE = LABELLED_REQUESTS_CTE + """,
outcome AS (
    SELECT run_id, ticker, count(*) AS requests, count_if(label = 'OK') AS ok_requests,
           count_if(label = 'OK') >= 1 AS succeeded
    FROM lab GROUP BY run_id, ticker
)"""

TICKER_OUTCOME_SQL = "WITH " + TICKER_OUTCOME_CTE + """
SELECT * FROM outcome
"""

RUN_SUMMARY_CTE = TICKER_OUTCOME_CTE + """,
summary AS (
    SELECT run_id, count(*) AS tickers_due, count_if(succeeded) AS succeeded,
           count_if(NOT succeeded) AS failed,
           count_if(succeeded) / count(*) * 100 AS success_rate,
           coalesce(string_agg(CASE WHEN NOT succeeded THEN ticker END, ', ' ORDER BY ticker), '')
               AS failed_tickers,
           CASE WHEN count_if(NOT succeeded) = 0 THEN 'ALL'
                WHEN count_if(succeeded) = 0 THEN 'NONE' ELSE 'PARTIAL' END AS outcome
    FROM outcome GROUP BY run_id
)"""

RUN_SUMMARY_SQL = "WITH " + RUN_SUMMARY_CTE + """
SELECT * FROM summary
"""

LOG_PARSE_CTE = """
b AS (
    SELECT run_id, line_no, line,
        regexp_matches(line, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2},\\d{3} - [A-Za-z]+ - ')
            AS pre
    FROM run_logs
),
m AS (
    SELECT run_id, line_no,
        CASE WHEN pre THEN strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') END AS ts,
        CASE WHEN pre THEN regexp_extract(line, '^[^ ]+ [^ ]+ - ([A-Za-z]+) - ', 1) END AS level,
        CASE WHEN pre THEN regexp_extract(line, '^[^ ]+ [^ ]+ - [A-Za-z]+ - (.*)$', 1)
             ELSE line END AS message
    FROM b
),
parsed AS (
    SELECT run_id, line_no, ts, level, message,
        TRY_CAST(nullif(regexp_extract(message, 'Processing ticker (\\d+)/(\\d+): (.*)$', 1), '')
                 AS INTEGER) AS progress_i,
        TRY_CAST(nullif(regexp_extract(message, 'Processing ticker (\\d+)/(\\d+): (.*)$', 2), '')
                 AS INTEGER) AS progress_n,
        CASE WHEN regexp_matches(message, 'Processing ticker (\\d+)/(\\d+): (.*)$')
             THEN regexp_extract(message, 'Processing ticker (\\d+)/(\\d+): (.*)$', 3) END AS ticker,
        TRY_CAST(nullif(regexp_extract(message, 'from (\\d{4}-\\d{2}-\\d{2}) to (\\d{4}-\\d{2}-\\d{2})',
                 1), '') AS DATE) AS range_start,
        TRY_CAST(nullif(regexp_extract(message, 'from (\\d{4}-\\d{2}-\\d{2}) to (\\d{4}-\\d{2}-\\d{2})',
                 2), '') AS DATE) AS range_end,
        nullif(regexp_extract(message,
            '^(Total tickers analyzed|Successfully processed|Failed|Files uploaded): (-?\\d+)', 1), '')
            AS counter,
        TRY_CAST(nullif(regexp_extract(message,
            '^(Total tickers analyzed|Successfully processed|Failed|Files uploaded): (-?\\d+)', 2), '')
            AS BIGINT) AS counter_value
    FROM m
)"""

LOG_PARSE_SQL = "WITH " + LOG_PARSE_CTE + """
SELECT * FROM parsed
"""

LOG_RUN_STATS_SQL = "WITH " + LOG_PARSE_CTE + """,
per AS (
    SELECT run_id,
        coalesce(arg_max(counter_value, line_no) FILTER (WHERE counter = 'Total tickers analyzed'), 0)
            AS total_tickers,
        coalesce(arg_max(counter_value, line_no) FILTER (WHERE counter = 'Successfully processed'), 0)
            AS successful,
        coalesce(arg_max(counter_value, line_no) FILTER (WHERE counter = 'Failed'), 0) AS failed,
        coalesce(arg_max(counter_value, line_no) FILTER (WHERE counter = 'Files uploaded'), 0)
            AS files_uploaded,
        coalesce(arg_min(strftime(range_start, '%Y-%m-%d') || ' to ' || strftime(range_end, '%Y-%m-%d'),
                         line_no) FILTER (WHERE range_start IS NOT NULL AND range_end IS NOT NULL),
                 'Unknown') AS date_range,
        arg_max(message, line_no) FILTER (WHERE progress_i IS NOT NULL) AS last_progress,
        count_if(coalesce(counter = 'Total tickers analyzed', false)) = 0 AS failed_run
    FROM parsed GROUP BY run_id
),
tails AS (
    SELECT run_id, list(line ORDER BY line_no) AS tail FROM (
        SELECT run_id, line_no, line,
               row_number() OVER (PARTITION BY run_id ORDER BY line_no DESC) AS k
        FROM run_logs
    ) WHERE k <= 20 GROUP BY run_id
)
SELECT p.run_id, p.total_tickers, p.successful, p.failed, p.files_uploaded, p.date_range,
       p.last_progress, p.failed_run,
       CASE WHEN p.failed_run THEN t.tail ELSE [] END AS tail
FROM per p LEFT JOIN tails t ON t.run_id = p.run_id
"""

RUN_REPORT_SQL = """
WITH s AS (
    SELECT run_id, line_no,
        CASE WHEN regexp_matches(line, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2},\\d{3} - [A-Za-z]+ - ')
             THEN strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') END AS ts,
        TRY_CAST(nullif(regexp_extract(line, 'Total tickers analyzed: (-?\\d+)', 1), '') AS BIGINT) AS tt,
        TRY_CAST(nullif(regexp_extract(line, 'Successfully processed: (-?\\d+)', 1), '') AS BIGINT) AS sp,
        TRY_CAST(nullif(regexp_extract(line, 'Failed: (-?\\d+)', 1), '') AS BIGINT) AS fl,
        TRY_CAST(nullif(regexp_extract(line, 'Files uploaded: (-?\\d+)', 1), '') AS BIGINT) AS fu,
        TRY_CAST(nullif(regexp_extract(line, 'from (\\d{4}-\\d{2}-\\d{2}) to (\\d{4}-\\d{2}-\\d{2})', 1), '')
                 AS DATE) AS rs,
        TRY_CAST(nullif(regexp_extract(line, 'from (\\d{4}-\\d{2}-\\d{2}) to (\\d{4}-\\d{2}-\\d{2})', 2), '')
                 AS DATE) AS re,
        contains(line, 'Total tickers analyzed') AS total_line
    FROM run_logs
),
per AS (
    SELECT run_id,
        coalesce(arg_max(tt, line_no) FILTER (WHERE tt IS NOT NULL), 0) AS tt,
        coalesce(arg_max(sp, line_no) FILTER (WHERE sp IS NOT NULL), 0) AS sp,
        coalesce(arg_max(fl, line_no) FILTER (WHERE fl IS NOT NULL), 0) AS fl,
        coalesce(arg_max(fu, line_no) FILTER (WHERE fu IS NOT NULL), 0) AS fu,
        coalesce(arg_min(strftime(rs, '%Y-%m-%d') || ' to ' || strftime(re, '%Y-%m-%d'), line_no)
                 FILTER (WHERE rs IS NOT NULL AND re IS NOT NULL), 'Unknown') AS date_range,
        (epoch_ms(arg_max(ts, line_no) FILTER (WHERE ts IS NOT NULL))
         - epoch_ms(arg_min(ts, line_no) FILTER (WHERE ts IS NOT NULL))) // 1000 AS secs,
        count_if(total_line) AS totals
    FROM s GROUP BY run_id
)
SELECT run_id, CAST(tt AS INTEGER) AS total_tickers, CAST(sp AS INTEGER) AS successful_tickers,
       CAST(fl AS INTEGER) AS failed_tickers, CAST(fu AS INTEGER) AS files_uploaded, date_range,
       coalesce(lpad(CAST(secs // 3600 AS VARCHAR), 2, '0') || ':' ||
                lpad(CAST((secs % 3600) // 60 AS VARCHAR), 2, '0') || ':' ||
                lpad(CAST(secs % 60 AS VARCHAR), 2, '0'), '00:00:00') AS execution_time,
       CASE WHEN totals = 0 THEN 'FAILED' WHEN fl > 0 THEN 'PARTIAL' ELSE 'SUCCESS' END AS status,
       CASE WHEN tt = 0 THEN 0.0 ELSE sp / tt * 100 END AS success_rate
FROM per
"""

INGEST_PROGRESS_SQL = """
WITH t AS (SELECT DISTINCT TICKER_SYMBOL AS ticker FROM ticker_universe),
k AS (SELECT object_key, regexp_replace(object_key, '^.*/', '') AS base FROM stage_objects),
p AS (
    SELECT split_part(base, '_', 1) AS ticker, count(*) AS files FROM k
    WHERE object_key LIKE '%.parquet' AND contains(base, '_') GROUP BY 1
),
j AS (SELECT t.ticker, p.files FROM t LEFT JOIN p ON p.ticker = t.ticker)
SELECT count(*) AS universe_tickers, count_if(files > 0) AS tickers_seen,
       CAST(coalesce(sum(files), 0) AS BIGINT) AS files, count(*) * 18 AS expected_files,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE coalesce(sum(files), 0) / (count(*) * 18) * 100 END
           AS pct_complete
FROM j
"""

RUN_VERDICT_SQL = "WITH " + RUN_SUMMARY_CTE + """
SELECT run_id, outcome AS ingest_outcome, v.overall AS verification,
       CAST(CASE v.overall WHEN 'PASSED' THEN 0 WHEN 'WARNING' THEN 1 ELSE 2 END AS INTEGER)
           AS exit_code,
       (outcome = 'ALL' AND v.overall <> 'PASSED') OR (outcome <> 'ALL' AND v.overall = 'PASSED')
           AS disagrees
FROM summary, (""" + QUALITY_ROLLUP_SQL + """) v
"""


# ----------------------------------------------------------------------------- time left

# Seconds per ticker assumed before a run has shown its own pace (one call per 15 s).
DEFAULT_SECONDS_PER_TICKER = 15.0


def run_eta(logs: DataFrame, default_seconds: float = DEFAULT_SECONDS_PER_TICKER) -> DataFrame:
    """Per run with progress lines: tickers done and total (from the last progress line by line
    number), seconds per ticker observed between the first and last progress lines, tickers
    left and the estimated seconds left, and whether the run has finished (its summary exists).
    """
    parsed = log_parse(logs)
    progress = F.col("progress_i").isNotNull() & F.col("progress_n").isNotNull()
    timed = progress & F.col("ts").isNotNull()
    per_run = parsed.groupBy("run_id").agg(
        F.max_by(F.when(progress, F.struct("progress_i", "progress_n")),
                 F.when(progress, F.col("line_no"))).alias("_last"),
        F.min_by(F.when(timed, F.struct("progress_i", "ts")), F.when(timed, F.col("line_no")))
        .alias("_t0"),
        F.max_by(F.when(timed, F.struct("progress_i", "ts")), F.when(timed, F.col("line_no")))
        .alias("_t1"),
        F.count_if(F.col("counter") == "Total tickers analyzed").alias("_totals"),
    ).filter(F.col("_last").isNotNull())
    steps = F.col("_t1.progress_i") - F.col("_t0.progress_i")
    elapsed = F.timestamp_diff("MILLISECOND", F.col("_t0.ts"), F.col("_t1.ts")) / F.lit(1000.0)
    pace = F.when(steps > 0, elapsed / steps)
    left = F.greatest(F.col("_last.progress_n") - F.col("_last.progress_i"), F.lit(0))
    return per_run.select(
        "run_id",
        F.col("_last.progress_i").alias("tickers_done"),
        F.col("_last.progress_n").alias("tickers_total"),
        left.alias("tickers_left"),
        pace.cast("double").alias("seconds_per_ticker"),
        (left * F.coalesce(pace, F.lit(float(default_seconds)))).cast("double").alias("eta_seconds"),
        (F.col("_totals") > 0).alias("finished"),
    )


RUN_ETA_SQL = "WITH " + LOG_PARSE_CTE + """,
per AS (
    SELECT run_id,
        arg_max(progress_i, line_no) FILTER (WHERE progress_i IS NOT NULL AND progress_n IS NOT NULL)
            AS done,
        arg_max(progress_n, line_no) FILTER (WHERE progress_i IS NOT NULL AND progress_n IS NOT NULL)
            AS total,
        arg_min(progress_i, line_no) FILTER (WHERE progress_i IS NOT NULL AND progress_n IS NOT NULL
                                              AND ts IS NOT NULL) AS i0,
        arg_min(ts, line_no) FILTER (WHERE progress_i IS NOT NULL AND progress_n IS NOT NULL
                                     AND ts IS NOT NULL) AS t0,
        arg_max(progress_i, line_no) FILTER (WHERE progress_i IS NOT NULL AND progress_n IS NOT NULL
                                              AND ts IS NOT NULL) AS i1,
        arg_max(ts, line_no) FILTER (WHERE progress_i IS NOT NULL AND progress_n IS NOT NULL
                                     AND ts IS NOT NULL) AS t1,
        count_if(coalesce(counter = 'Total tickers analyzed', false)) AS totals
    FROM parsed GROUP BY run_id
),
p AS (
    SELECT *, CASE WHEN i1 - i0 > 0 THEN (epoch_ms(t1) - epoch_ms(t0)) / 1000.0 / (i1 - i0) END
                  AS pace,
           greatest(total - done, 0) AS left_
    FROM per WHERE done IS NOT NULL
)
SELECT run_id, done AS tickers_done, total AS tickers_total, left_ AS tickers_left,
       pace AS seconds_per_ticker, left_ * coalesce(pace, 15.0) AS eta_seconds,
       totals > 0 AS finished
FROM p
"""
