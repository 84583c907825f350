"""Version chains: their rows, also where one key holds most of the table, and the shuffles that they need."""

from __future__ import annotations

import pytest
from test_plans import plan_of

from blotter.plans.history import version_chains

COLUMNS = "ID long, kind string, `Updated On` string"
EARLY, LATE = "01/02/2024 10:00:00 AM", "03/04/2024 01:30:00 PM"
ROWS = [
    (1, "THEFT", EARLY),
    (1, "ROBBERY", LATE),
    (1, None, LATE),
    (2, "THEFT", None),
    (2, "ARSON", "2024-05-06"),
    (2, None, EARLY),
    (None, "THEFT", LATE),
]


@pytest.mark.parametrize("crowd", [0, 100_000])
def test_chains_of_repeated_and_odd_rows(spark, crowd):
    rows = spark.createDataFrame([*ROWS * 2, *[(3, "THEFT", EARLY)] * 500], COLUMNS)
    found = {(r["ID"], r["version"]): (r["kind"], r["Updated On"], r["is_current"], r["changed"]) for r in version_chains(rows, crowd=crowd).collect()}
    assert found == {
        (1, 1): ("THEFT", EARLY, False, []),
        (1, 2): ("ROBBERY", LATE, True, ["kind"]),
        (2, 1): ("THEFT", None, False, []),
        (2, 2): (None, EARLY, True, ["kind"]),
        (3, 1): ("THEFT", EARLY, True, []),
        (None, 1): ("THEFT", LATE, True, []),
    }


def test_rows_are_shuffled_once(spark):
    assert plan_of(version_chains(spark.createDataFrame(ROWS, COLUMNS)), "simple").count("Exchange") == 1


def test_repeats_of_a_crowded_key_meet_before_the_shuffle(spark):
    rows = spark.createDataFrame([*ROWS, *[(3, "THEFT", EARLY)] * 500], COLUMNS)
    plan = plan_of(version_chains(rows, crowd=100), "simple")
    assert plan.index("partial_max") < plan.index("REPARTITION_BY_COL") < plan.rindex("partial_max")
