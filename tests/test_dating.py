"""The creation timeline against a count of every year, and centuries against dates."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir, duck, norm_rows
from vitrine.operators.dating import (
    CREATION_TIMELINE_SQL,
    century_date_conflicts,
    century_years,
    creation_timeline,
)
from vitrine.sources.tables import read_table

MEDIA = "objectid long, datebegin long, dateend long"


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
def test_timeline_equals_a_count_of_every_year(spark, folder):
    got = creation_timeline(read_table(spark, data_dir(folder), "artifact_media"))
    want = duck(data_dir(folder)).execute(CREATION_TIMELINE_SQL).fetchall()
    assert want and norm_rows(map(tuple, got.collect())) == norm_rows(want)


def test_timeline_counts_an_object_once_a_year(spark):
    rows = [(1, -5, 5), (1, -5, 5), (1, 3, 8), (1, 9, 9), (2, 4, 5), (3, 10, 10),
            (4, 0, 7), (4, 7, 0), (4, None, 7), (4, 7, 6)]
    got = creation_timeline(spark.createDataFrame(rows, MEDIA)).collect()
    assert list(map(tuple, got)) == [(-5, 3, 1), (4, 5, 2), (6, 10, 1)]
    assert creation_timeline(spark.createDataFrame([], MEDIA)).collect() == []


def test_only_whole_centuries_are_read(spark):
    texts = {"11th century": (1001, 1100), "  Late  1st  CENTURY bce ": (-100, -1),
             "mid-16th century": (1501, 1600), "19th-20th century": (1801, 2000),
             "6th–5th century BC": (-600, -401), "21st century AD": (2001, 2100),
             "13th-11th century CE": (1001, 1300), "99th century": (9801, 9900),
             "11st century": None, "0th century": None, "100th century": None, "century": None,
             "11th century?": None, "early": None, "": None, None: None}
    rows = century_years(spark.createDataFrame([(1, t) for t in texts], "id long, century string"))
    assert {r.century: (r.century_from, r.century_to) for r in rows.collect()} == {
        t: years for t, years in texts.items() if years}


def test_conflicts_have_no_year_in_common(spark):
    metadata = spark.createDataFrame(
        [(1, "11th century"), (1, "11th century"), (1, "2nd century BCE"), (2, "1st century"),
         (3, "unknown")], "id long, century string")
    media = spark.createDataFrame(
        [(1, 1100, 1200), (1, 1100, 1200), (1, 1150, 1101), (2, -3, -1), (2, 0, 500),
         (2, None, 500), (3, 5, 5)], MEDIA)
    assert norm_rows(map(tuple, century_date_conflicts(metadata, media).collect())) == norm_rows([
        (1, "11th century", 1150, 1101, 1001, 1100, 1),
        (1, "2nd century BCE", 1100, 1200, -200, -101, 1201),
        (1, "2nd century BCE", 1150, 1101, -200, -101, 1202),
        (2, "1st century", -3, -1, 1, 100, 2)])
