"""Sensor names: standard forms, replicate symbols and exclusion rules, as Column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Aliases applied after the generic clean-up: old precipitation gauge names -> standard names.
NAME_ALIASES = [("A_tot_NRT_Tot", "A_tot_NRT_12_1_1_Tot"), ("P_TB_Tot", "P_13_1_2_Tot")]

# Quantities averaged over their replicate sensors into the bare symbol.
REPLICATE_SYMBOLS = [
    "TS", "SWC", "G", "WTD", "SW_IN", "SW_OUT", "LW_IN", "LW_OUT", "PPFD_OUT", "PPFD_DIF", "D_SNOW",
]
# Name parts that mark signals, sensitivities, calibration flags and statistics, not replicates.
REPLICATE_EXCLUDE = ["_IU_", "_SF", "_ISCAL_", "_Max", "_Std"]

# Parts of raw names dropped before processing: sensor signals and scratch values.
EXCESS_PARTS = ["_IU", "_delete_me"]


def strip_first_avg(name: Column) -> Column:
    """Remove the first ``_Avg`` from a name."""
    return F.regexp_replace(name, "^(.*?)_Avg", "$1")


def standard_name(name: Column) -> Column:
    """Syntactic name: non ``[A-Za-z0-9._]`` characters become '.', first ``_Avg`` and ``_HMP`` go."""
    s = F.regexp_replace(name, "[^A-Za-z0-9._]", ".")
    s = strip_first_avg(s)
    s = F.regexp_replace(s, "^(.*?)_HMP", "$1")
    for old, new in NAME_ALIASES:
        s = F.replace(s, F.lit(old), F.lit(new))
    return s


def strip_first_avg_py(name: str) -> str:
    i = name.find("_Avg")
    return name if i < 0 else name[:i] + name[i + 4 :]


def replicate_members(symbol: str, names: Iterable[str]) -> list[str]:
    """Names that count towards ``symbol``: prefixed ``symbol_`` and none of the exclusions."""
    return sorted(
        n for n in names if n.startswith(symbol + "_") and not any(x in n for x in REPLICATE_EXCLUDE)
    )


def is_excess(name: Column, remove_std: bool = True) -> Column:
    """Signal and scratch columns (and, optionally, standard deviations)."""
    cond = F.lit(False)
    for part in EXCESS_PARTS:
        cond = cond | F.contains(name, F.lit(part))
    if remove_std:
        cond = cond | F.endswith(name, F.lit("_Std"))
    return cond
