"""Backfill: one run's landed responses to staged monthly bar files, failures isolated per
ticker.

A failed request never stops the run: it is labelled ERROR or NO_DATA and listed with its
reason, and only OK payloads become bars. All bars of a ticker-month (from however many
responses) are grouped before the single write of that month's file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.payloads import labelled, normalized
from barlake.plans.staging import WRITE_MONTHLY_SQL, StagedRun, read_back, stage
from barlake.schema import ERROR, OK


@dataclass
class BackfillResult:
    staged: StagedRun
    outcomes: DataFrame
    problems: DataFrame

    @property
    def rows(self) -> DataFrame:
        return read_back(self.staged)


def backfill(responses: DataFrame, run_id: int, stage_root: str,
             layout: str = "monthly") -> BackfillResult:
    """Stage the bars of run ``run_id`` under ``stage_root``, one file per ticker-month.

    ``outcomes``: per ticker of the run, whether it produced a file and had no ERROR request.
    ``problems``: the run's ERROR and NO_DATA requests with their label and reason.
    """
    run = responses.filter(F.col("run_id") == F.lit(run_id))
    staged = stage(normalized(run), stage_root, layout=layout)
    labels = labelled(run).select("request_id", "ticker", "label", "reason").persist()
    per_ticker = labels.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("label") == OK).alias("ok_requests"),
        F.count_if(F.col("label") == ERROR).alias("error_requests"),
    )
    # An OK request carries at least one bar, and every bar lands in a file.
    produced = F.col("ok_requests") > 0
    outcomes = per_ticker.select(
        "ticker", "requests", "ok_requests", "error_requests",
        produced.alias("produced_file"),
        (produced & (F.col("error_requests") == 0)).alias("succeeded"),
    )
    problems = labels.filter(F.col("label") != OK)
    return BackfillResult(staged=staged, outcomes=outcomes, problems=problems)


# DuckDB statement of the rows a backfill of the earliest run stages (monthly files).
BACKFILL_SQL = WRITE_MONTHLY_SQL
