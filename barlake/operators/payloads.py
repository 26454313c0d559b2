"""Landed API responses: parsing, labelling and normalizing into bars.

Every operator here takes the ``api_responses`` table (one row per request as landed, a
request possibly landed twice) and works per request; nothing needs a join. Bodies are parsed
where they are read. Repeated requests are removed afterwards, so what is shuffled is the
parsed bars and never the response texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions import payload as P
from barlake.functions import time as TM
from barlake.schema import OK

def parsed_requests(responses: DataFrame, *columns: str) -> DataFrame:
    """One row per request id with the given columns and the parsed body.

    Rows repeating a request id are copies, so any one is kept.
    """
    wanted = list(dict.fromkeys(["request_id", *columns, "body"]))
    return P.with_parsed(responses.select(*wanted)).dropDuplicates(["request_id"])


def labelled(responses: DataFrame) -> DataFrame:
    """Distinct requests with parsed bodies and their ``label`` and ``reason``."""
    parsed = parsed_requests(responses, *responses.columns)
    return parsed.withColumns(
        {"label": P.label(F.col("http_status")), "reason": P.failure_reason(F.col("http_status"))}
    )


def payload_gate(responses: DataFrame) -> DataFrame:
    """Label every request OK, NO_DATA or ERROR, with its number of results."""
    parsed = parsed_requests(responses, "run_id", "ticker", "http_status")
    return parsed.select(
        "request_id",
        "run_id",
        "ticker",
        P.label(F.col("http_status")).alias("label"),
        P.n_results().cast("int").alias("n_results"),
    )


def payload_parse(responses: DataFrame) -> DataFrame:
    """One row per element of each valid body's results array, in array order."""
    parsed = parsed_requests(responses, "ticker").filter(F.col(P.VALID))
    return parsed.select(
        "request_id",
        "ticker",
        P.status().alias("status"),
        F.posexplode(P.results()).alias("pos", "e"),
    ).select(
        "request_id",
        "ticker",
        "status",
        F.col("pos").cast("int").alias("pos"),
        *[F.col("e").getField(f).alias(f) for f in P.BAR_FIELDS],
    )


def normalized(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Bars of every OK request in the staged file schema, keyed by request id and position.

    ``keep`` carries request columns (``run_id``, ``requested_at`` ...) along.
    """
    return bars_of(labelled(responses), keep)


def bars_of(requests: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``normalized`` for requests that are parsed and labelled already."""
    keep = keep or []
    ok = requests.filter(F.col("label") == OK)
    exploded = ok.select(
        "request_id", "ticker", *keep, F.posexplode(P.results()).alias("pos", "e")
    )
    e = F.col("e")
    return exploded.select(
        "request_id",
        F.col("pos").cast("int").alias("pos"),
        *keep,
        F.col("ticker").alias("TICKER"),
        TM.midnight(TM.trade_date(e.getField("t"))).alias("OHLC_DATE"),
        e.getField("o").alias("OPEN_PRICE"),
        e.getField("h").alias("HIGH_PRICE"),
        e.getField("l").alias("LOW_PRICE"),
        e.getField("c").alias("CLOSE_PRICE"),
        e.getField("v").alias("TRADING_VOLUME"),
        TM.bar_timestamp(e.getField("t")).alias("OHLC_TIMESTAMP"),
    )


def bar_normalize(responses: DataFrame) -> DataFrame:
    """Every OK payload as bars: Eastern trading date at midnight, UTC wall-clock timestamp."""
    return normalized(responses)


def request_failures(responses: DataFrame) -> DataFrame:
    """Per run and first failure reason: requests and distinct tickers."""
    return (
        labelled(responses)
        .groupBy("run_id", "reason")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ticker").alias("tickers"))
    )


def latest_feed_bars(responses: DataFrame) -> DataFrame:
    """One bar per ticker and date, the newest response winning.

    Newest is the latest ``requested_at``, then the larger request id, then the lower position.
    ``versions`` counts the distinct value tuples seen for the ticker-date. One aggregate with
    ``max_by`` is partial-aggregated map-side, so a ticker present in many responses never
    gathers all of its copies in one task.
    """
    bars = normalized(responses, keep=["requested_at"])
    values = ["OPEN_PRICE", "HIGH_PRICE", "LOW_PRICE", "CLOSE_PRICE", "TRADING_VOLUME"]
    newest = F.struct(F.col("requested_at"), F.col("request_id"), (-F.col("pos")).alias("neg_pos"))
    picked = F.struct(*values, "OHLC_TIMESTAMP", "request_id", "requested_at")
    agg = bars.groupBy("TICKER", "OHLC_DATE").agg(
        F.max_by(picked, newest).alias("w"),
        F.count_distinct(F.struct(*values)).alias("versions"),
    )
    return agg.select(
        "TICKER",
        "OHLC_DATE",
        *[F.col("w").getField(v).alias(v) for v in values],
        F.col("w").getField("OHLC_TIMESTAMP").alias("OHLC_TIMESTAMP"),
        F.col("w").getField("request_id").alias("request_id"),
        F.col("w").getField("requested_at").alias("requested_at"),
        F.col("versions").cast("long").alias("versions"),
    )


def union_chunks(responses: DataFrame) -> DataFrame:
    """Per run and ticker: the non-empty OK chunks concatenated, duplicates kept."""
    bars = normalized(responses, keep=["run_id"])
    return bars.groupBy("run_id", F.col("TICKER").alias("ticker")).agg(
        F.count_distinct("request_id").alias("chunks"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("OHLC_DATE").alias("distinct_days"),
        F.min("OHLC_DATE").alias("first_date"),
        F.max("OHLC_DATE").alias("last_date"),
    )


def month_ranges(responses: DataFrame) -> DataFrame:
    """Each distinct request's inclusive date range cut into calendar-month pieces."""
    req = responses.select("request_id", "start_date", "end_date").dropDuplicates(["request_id"])
    return req.select(
        "request_id",
        F.inline(TM.month_pieces(F.col("start_date"), F.col("end_date"))),
    )


def run_bars(responses: DataFrame, run_id: int) -> DataFrame:
    """Bars of one run's OK requests, as staged files carry them."""
    return normalized(responses.filter(F.col("run_id") == F.lit(run_id)))


def default_run_id(responses: DataFrame) -> int:
    """The earliest run in the landed responses."""
    row = responses.agg(F.min("run_id")).first()
    return row[0]


# ---------------------------------------------------------------------------- result SQL
# DuckDB statements of what the operators above return, over the tables registered as views.

LABELLED_REQUESTS_CTE = """
req AS (
    SELECT * FROM api_responses
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY requested_at) = 1
),
chk AS (
    SELECT *, CASE WHEN body IS NULL THEN false
                   WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                   ELSE false END AS valid
    FROM req
),
par AS (
    SELECT *, CASE WHEN valid THEN body END AS jb FROM chk
),
els AS (
    SELECT *, from_json(json_extract(jb, '$.results'), '["JSON"]') AS el,
           json_extract_string(jb, '$.status') AS st
    FROM par
),
lab AS (
    SELECT *,
        CASE WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 OR NOT valid
                  THEN 'ERROR'
             WHEN coalesce(len(list_filter(el, lambda e: NOT list_has_all(json_keys(e),
                      ['t', 'o', 'h', 'l', 'c', 'v']))), 0) > 0 THEN 'ERROR'
             WHEN st IS DISTINCT FROM 'OK' OR coalesce(len(el), 0) = 0 THEN 'NO_DATA'
             ELSE 'OK' END AS label
    FROM els
)"""

NORMALIZED_BARS_CTE = LABELLED_REQUESTS_CTE + """,
flat AS (
    SELECT request_id, run_id, ticker, requested_at,
           unnest(el) AS e, unnest(generate_series(0, len(el) - 1)) AS pos
    FROM lab WHERE label = 'OK'
),
bars AS (
    SELECT request_id, CAST(pos AS INTEGER) AS pos, run_id, requested_at,
           ticker AS TICKER,
           CAST(CAST(timezone('America/New_York',
                to_timestamp(CAST(json_extract(e, '$.t') AS BIGINT) / 1000.0)) AS DATE)
                AS TIMESTAMP) AS OHLC_DATE,
           CAST(json_extract(e, '$.o') AS DOUBLE) AS OPEN_PRICE,
           CAST(json_extract(e, '$.h') AS DOUBLE) AS HIGH_PRICE,
           CAST(json_extract(e, '$.l') AS DOUBLE) AS LOW_PRICE,
           CAST(json_extract(e, '$.c') AS DOUBLE) AS CLOSE_PRICE,
           CAST(json_extract(e, '$.v') AS DOUBLE) AS TRADING_VOLUME,
           epoch_ms(CAST(json_extract(e, '$.t') AS BIGINT)) AS OHLC_TIMESTAMP
    FROM flat
)"""

PAYLOAD_GATE_SQL = "WITH " + LABELLED_REQUESTS_CTE + """
SELECT request_id, run_id, ticker, label,
       CAST(CASE WHEN valid THEN coalesce(len(el), 0) END AS INTEGER) AS n_results
FROM lab
"""

PAYLOAD_PARSE_SQL = "WITH " + LABELLED_REQUESTS_CTE + """,
flat AS (
    SELECT request_id, ticker, st AS status, unnest(el) AS e,
           unnest(generate_series(0, len(el) - 1)) AS pos
    FROM lab WHERE valid
)
SELECT request_id, ticker, status, CAST(pos AS INTEGER) AS pos,
       CAST(json_extract(e, '$.t') AS BIGINT) AS t,
       CAST(json_extract(e, '$.o') AS DOUBLE) AS o,
       CAST(json_extract(e, '$.h') AS DOUBLE) AS h,
       CAST(json_extract(e, '$.l') AS DOUBLE) AS l,
       CAST(json_extract(e, '$.c') AS DOUBLE) AS c,
       CAST(json_extract(e, '$.v') AS DOUBLE) AS v
FROM flat
"""

BAR_NORMALIZE_SQL = "WITH " + NORMALIZED_BARS_CTE + """
SELECT request_id, pos, TICKER, OHLC_DATE, OPEN_PRICE, HIGH_PRICE, LOW_PRICE, CLOSE_PRICE,
       TRADING_VOLUME, OHLC_TIMESTAMP
FROM bars
"""

REQUEST_FAILURES_SQL = "WITH " + LABELLED_REQUESTS_CTE + """,
why AS (
    SELECT run_id, ticker,
        CASE WHEN http_status IS NULL THEN 'TRANSPORT'
             WHEN http_status NOT BETWEEN 200 AND 299 THEN 'HTTP_' || http_status
             WHEN NOT valid THEN 'INVALID_JSON'
             WHEN coalesce(len(list_filter(el, lambda e: NOT list_has_all(json_keys(e),
                      ['t', 'o', 'h', 'l', 'c', 'v']))), 0) > 0 THEN 'MISSING_FIELD'
             WHEN st IS NULL THEN 'STATUS_NULL'
             WHEN st <> 'OK' THEN 'STATUS_' || st
             WHEN coalesce(len(el), 0) = 0 THEN 'EMPTY'
             ELSE 'OK' END AS reason
    FROM lab
)
SELECT run_id, reason, count(*) AS requests, count(DISTINCT ticker) AS tickers
FROM why GROUP BY run_id, reason
"""

LATEST_FEED_BARS_SQL = "WITH " + NORMALIZED_BARS_CTE + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY TICKER, OHLC_DATE
                                 ORDER BY requested_at DESC, request_id DESC, pos ASC) AS rk,
           count(DISTINCT (OPEN_PRICE, HIGH_PRICE, LOW_PRICE, CLOSE_PRICE, TRADING_VOLUME))
               OVER (PARTITION BY TICKER, OHLC_DATE) AS versions
    FROM bars
)
SELECT TICKER, OHLC_DATE, OPEN_PRICE, HIGH_PRICE, LOW_PRICE, CLOSE_PRICE, TRADING_VOLUME,
       OHLC_TIMESTAMP, request_id, requested_at, versions
FROM ranked WHERE rk = 1
"""

UNION_CHUNKS_SQL = "WITH " + NORMALIZED_BARS_CTE + """
SELECT run_id, TICKER AS ticker, count(DISTINCT request_id) AS chunks, count(*) AS rows,
       count(DISTINCT OHLC_DATE) AS distinct_days, min(OHLC_DATE) AS first_date,
       max(OHLC_DATE) AS last_date
FROM bars GROUP BY run_id, TICKER
"""

MONTH_RANGES_SQL = """
WITH req AS (
    SELECT DISTINCT request_id, start_date, end_date FROM api_responses
    WHERE start_date <= end_date
),
months AS (
    SELECT request_id, start_date, end_date,
           unnest(generate_series(date_trunc('month', start_date),
                                  date_trunc('month', end_date), INTERVAL 1 MONTH)) AS m
    FROM req
)
SELECT request_id, CAST(greatest(m, start_date) AS DATE) AS piece_start,
       CAST(least(last_day(m), end_date) AS DATE) AS piece_end
FROM months
"""
