"""Acceptance test for lookahead bias, run on real data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from asknown.plans.inputs import RawInputs
from asknown.quality.lookahead import count_snapshot_diffs
from asknown.storage.scratch import materialize


def run_lookahead_audit(inputs: RawInputs, cutoff: date, run_date: date) -> DataFrame:
    """Count differences between index snapshots built with and without data after ``cutoff``.

    Returns one row per mode and rebalance date up to the cutoff. In ``strict`` mode all difference
    counts must be 0; in ``default`` mode ``n_other`` must be 0.
    """
    dates = inputs.rebalance_dates.through(cutoff)

    def snapshot(source: RawInputs) -> DataFrame:
        default_df = (
            source.lookup(run_date).universe(dates).selectExpr("'default' AS mode", "*")
        )
        strict_df = (
            source.strict_lookup().universe(dates).selectExpr("'strict' AS mode", "*")
        )
        return materialize(default_df.unionByName(strict_df))

    return count_snapshot_diffs(
        snapshot(inputs.known_on(cutoff)), snapshot(inputs), by=["mode"]
    )
