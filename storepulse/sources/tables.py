"""Landed input tables of an acquisition service.

A folder holds one Parquet dataset per table. ``Tables`` reads each lazily
with column pruning left to Catalyst, and offers the de-duplicated views
that every operator needs (re-landed response rows and repeated feed events
are exact copies and must count once).
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = (
    "acquisition_runs",
    "store_roster",
    "search_responses",
    "detail_pages",
    "prior_export",
    "dead_letter_lines",
    "outcome_feed",
    "detail_requests",
    "page_envelopes",
    "export_archive",
)


class Tables:
    """Lazy accessors for the tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        path = os.path.join(self.folder, f"{name}.parquet")
        return self.spark.read.parquet(path)

    @cached_property
    def runs(self) -> DataFrame:
        return self.read("acquisition_runs")

    @cached_property
    def roster(self) -> DataFrame:
        return self.read("store_roster")

    @cached_property
    def raw_responses(self) -> DataFrame:
        return self.read("search_responses")

    @cached_property
    def responses(self) -> DataFrame:
        """Search responses as landed.

        Re-landed copies are exact copies (same ``response_id``). They are not
        removed here, since that would shuffle every body; each job removes
        them after projecting its rows down to small columns.
        """
        return self.raw_responses

    @cached_property
    def detail_pages(self) -> DataFrame:
        return self.read("detail_pages")

    @cached_property
    def prior_export(self) -> DataFrame:
        return self.read("prior_export")

    @cached_property
    def dead_letter_lines(self) -> DataFrame:
        return self.read("dead_letter_lines")

    @cached_property
    def detail_requests(self) -> DataFrame:
        return self.read("detail_requests")

    @cached_property
    def page_envelopes(self) -> DataFrame:
        return self.read("page_envelopes")

    @cached_property
    def export_archive(self) -> DataFrame:
        return self.read("export_archive")

    @cached_property
    def raw_outcome_feed(self) -> DataFrame:
        return self.read("outcome_feed")

    @cached_property
    def outcome_feed(self) -> DataFrame:
        """Feed events with repeated copies removed (one row per feed_id)."""
        return self.raw_outcome_feed.dropDuplicates(["feed_id"])


def filter_run(df: DataFrame, run_key: str | None, column: str = "run_key") -> DataFrame:
    """Restrict to one run when ``run_key`` is given; all runs otherwise."""
    if run_key is None:
        return df
    return df.filter(F.col(column) == F.lit(run_key))
