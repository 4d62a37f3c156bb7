"""Site profile: canonical variables, bounds and fill plans, all read from configuration tables.

Configuration tables are small and fixed (tens of rows); reading them to the driver to build
column expressions is metadata work, never data work.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Variables on the level-0 record that no fill step touches but that are still delivered.
UNFILLED_VARIABLES = ["P_12_1_1", "WTD_4_1_1"]

# Logger tables in join precedence order, and the sampling interval each is expected to have.
LOGGER_TABLE_ORDER = ["L01_F01", "L02_F01", "L03_F02", "L04_F01"]
EXPECTED_INTERVAL_SECONDS = {"L01_F01": 600, "L02_F01": 600, "L03_F02": 60, "L04_F01": 1800}

# Quality codes and their labels.
QC_LABELS = {
    0: "observed",
    1: "missing",
    2: "time",
    3: "regn",
    4: "nightzero",
    5: "noneg",
    6: "zero",
    7: "era5",
}
QC_CODE = {v: k for k, v in QC_LABELS.items()}


@dataclass(frozen=True)
class FillStep:
    step: int
    variable: str
    method: str
    covariate: str | None
    fit: bool | None
    k: int | None
    keep: tuple[int, ...]


def fill_steps(fill_plan: DataFrame, plan: str) -> list[FillStep]:
    """The ordered steps of one plan (repeated rows of a step are copies)."""
    rows = (
        fill_plan.filter(F.col("plan") == plan)
        .dropDuplicates(["plan", "step"])
        .orderBy("step")
        .collect()
    )
    return [
        FillStep(r.step, r.variable, r.method, r.covariate, r.fit, r.k, tuple(r.keep or ()))
        for r in rows
    ]


def canonical_variables(fill_plan: DataFrame, plan: str = "level1") -> list[str]:
    """Variables of the level record: those the plan fills plus the unfilled ones."""
    names = {s.variable for s in fill_steps(fill_plan, plan)} | set(UNFILLED_VARIABLES)
    return sorted(names)


def bounds_rules(bounds: DataFrame, rule_set: str) -> DataFrame:
    """One bounds row per variable of a rule set."""
    return bounds.filter(F.col("rule_set") == rule_set).dropDuplicates(["rule_set", "variable"])
