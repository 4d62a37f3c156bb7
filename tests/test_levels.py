"""Invariants of level 0 and level 1 on the medium tables."""

import pytest
from pyspark.sql import functions as F

from metqc.jobs import ingest, levels
from metqc.plans import level1 as l1
from metqc.profile import canonical_variables
from metqc.tables import Tables
from tests.compare import duck


@pytest.fixture(scope="module")
def level0(spark, sf01):
    return levels.build_logger_level0(Tables(spark, sf01)).toPandas()


def test_level0_grid_is_complete_and_coded(spark, sf01, level0):
    t = Tables(spark, sf01)
    n_vars = len(canonical_variables(t.fill_plan))
    assert n_vars == 37
    for station, g in level0.groupby("station"):
        ts = g["ts"].drop_duplicates().sort_values()
        assert len(g) == n_vars * len(ts)
        steps = ts.diff().dropna().dt.total_seconds()
        assert (steps == 1800).all()
    assert ((level0["qc"] == 1) == level0["value"].isna()).all()


def test_level0_spans_the_first_tables_half_hours(spark, sf01, level0):
    sql = ingest.HALF_HOUR_MEANS_SQL.replace(
        "FROM deduped_values GROUP BY ALL", "FROM deduped_values WHERE logger_table = 'L01_F01' GROUP BY ALL"
    )
    means = duck(sf01, sql)
    want = means.groupby("station")["ts"].agg(["min", "max"])
    got = level0.groupby("station")["ts"].agg(["min", "max"])
    assert sorted(want.index) == sorted(got.index)
    for s in want.index:
        for edge in ("min", "max"):
            assert got.loc[s, edge] == want.loc[s, edge]


def test_level1_changes_only_selected_cells(spark, sf01):
    t = Tables(spark, sf01)
    lvl0 = levels.build_logger_level0(t)
    coded = l1.coded_level(lvl0, t.bounds)
    lvl1 = l1.level1(lvl0, t.bounds, t.fill_plan, t.stations)
    j = coded.alias("c").join(lvl1.alias("f"), ["station", "variable", "ts"], "full")
    assert j.filter(F.col("c.qc").isNull() | F.col("f.qc").isNull()).count() == 0
    observed = j.filter(F.col("c.qc") == 0)
    assert observed.filter((F.col("f.qc") != 0) | ~F.col("c.value").eqNullSafe(F.col("f.value"))).count() == 0
    codes = {r.qc for r in lvl1.select("qc").distinct().collect()}
    assert codes <= {0, 1, 2, 4, 6}
    snow = {r.qc for r in lvl1.filter(F.col("variable") == "D_SNOW").select("qc").distinct().collect()}
    assert snow <= {0, 6}
    zeros = lvl1.filter(F.col("qc").isin(4, 6) & (F.col("value") != 0)).count()
    assert zeros == 0
    assert lvl1.filter((F.col("qc") == 2) & (F.col("value").isNull() | F.isnan("value"))).count() == 0
