"""Station values and hour loads on small made-up rows, whatever the host's time zone."""

import time
from datetime import datetime, timedelta, timezone

import pytest

from strata.plans.pageviews import load_interval, read_loaded, span_hours
from strata.sources.fixed_width import parse_station_lines


def test_only_numbers_are_valid_values(spark):
    line = lambda code, value: f"{code:>17}" + "2024-03-01 00:00:00".ljust(24) + "Temperatura".ljust(41) + value
    cases = [("1", "21,5", True), ("1", "NaN", False), ("1", "5d", False), ("1", "", False), ("x", "3,0", False), ("", "3,0", False), ("1", "-9999", False), ("1", "-0,5", True)]
    got = parse_station_lines(spark.createDataFrame([(line(c, v),) for c, v, _ in cases], "line string")).collect()
    assert [r.valid for r in got] == [x for *_, x in cases]


@pytest.fixture()
def new_york(monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_hours_are_utc_and_an_empty_reload_empties_the_hour(spark, scratch, new_york):
    start = datetime(2024, 3, 1, tzinfo=timezone.utc)
    assert span_hours(spark, start, start + timedelta(28)).count() == 672
    rows = lambda *lines: spark.createDataFrame([(f"pageviews/2024/2024-03/pageviews-20240301-{h:02}0000", x) for h, x in lines], "path string, line string")
    table = scratch + "/hours"
    load_interval(rows((0, "en A 3 10"), (1, "en B 4 10")), start, start + timedelta(hours=2), table)
    load_interval(rows((0, "broken")), start, start + timedelta(hours=1), table)
    assert [(r.page_title, r.views) for r in read_loaded(spark, table).collect()] == [("B", 4)]
