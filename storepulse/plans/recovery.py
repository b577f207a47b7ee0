"""The error retry of a published export.

Error rows of the export are reduced to one record per store code,
recomputed from the next pass's responses (variants without Japanese names,
the job suffix first, the export's original timestamp) and merged back.
When there is nothing to retry the export is returned unchanged.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators import recovery
from storepulse.operators.ordinal import with_ordinal
from storepulse.plans.acquisition import Acquisition
from storepulse.session import materialize
from storepulse.sources.tables import Tables

RETRY_PASS = 2


class ErrorRetry:
    """Retry of ``export`` (default: the folder's prior export) against its run's next pass."""

    def __init__(self, tables: Tables, export: DataFrame | None = None, retry_pass: int = RETRY_PASS):
        self.tables = tables
        self.export = export if export is not None else tables.prior_export
        self.retry_pass = retry_pass

    @cached_property
    def run_keys(self) -> DataFrame:
        return recovery.export_run(self.export, self.tables.runs).select("run_key")

    @cached_property
    def errors(self) -> DataFrame:
        return recovery.extract_error_rows(self.export)

    @cached_property
    def records(self) -> DataFrame:
        return recovery.sanitize_error_rows(self.errors)

    @cached_property
    def retry_acquisition(self) -> Acquisition:
        runs = self.tables.runs.join(self.run_keys, "run_key", "left_semi")
        acq = Acquisition(self.tables, use_jp_names=False, force_job_suffix=True, passes=(self.retry_pass,))
        acq.__dict__["runs"] = runs
        return acq

    @cached_property
    def retried(self) -> DataFrame:
        acq = self.retry_acquisition
        return materialize(recovery.retry_results(self.records, self.export, acq.run_stores, acq.store_results_full), "retried_stores")

    @cached_property
    def retry_rows(self) -> DataFrame:
        return recovery.retry_rows_in_export_layout(self.retried)

    @cached_property
    def skipped(self) -> bool:
        """True when there is no error row or no sanitized record (a scalar check)."""
        return not self.records.filter(F.col("export_row").isNotNull()).take(1)

    @cached_property
    def merged(self) -> DataFrame:
        if self.skipped:
            unchanged = with_ordinal(self.export, "export_row", "merged_pos")
            return unchanged.select("merged_pos", *recovery.MERGE_COLUMNS)
        return recovery.merge_retry_results(self.export, self.retry_rows)

    @cached_property
    def audit(self) -> DataFrame:
        return recovery.retry_audit(self.errors, self.records.filter(F.col("export_row").isNotNull()),
                                    self.retried, self.export, self.merged)

    def write(self, out_dir: str) -> DataFrame:
        """Write the merged export and the audit row, which says why nothing was retried if so.

        The tables are ``out_dir``/export and ``out_dir``/audit. Returns the written export.
        """
        path = os.path.join(out_dir, "export")
        self.merged.write.mode("overwrite").parquet(path)
        self.merged = self.export.sparkSession.read.parquet(path)
        self.audit.write.mode("overwrite").parquet(os.path.join(out_dir, "audit"))
        return self.merged
