"""Attacks, root causes, signatures, lateness and daily risers on small made-up rows."""

import datetime as dt

from strata.operators.scan import largest_before
from strata.plans.incidents import attack_incidents, error_signatures, root_causes
from strata.plans.pageviews import daily_risers

EVENTS = "event_ts timestamp, host string, level string, request_id string, message string"
START = dt.datetime(2024, 3, 1, 10, 0, 0)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def login(seconds, kind, host="h1", source="1.2.3.4"):
    return at(seconds), host, None, None, f"{kind} password for root from {source} port 22"


def incidents(spark, rows):
    found = attack_incidents(spark.createDataFrame(rows, EVENTS)).collect()
    return {(r["source"], (r["started_at"] - START).total_seconds()): (r["n_failures"], r["hosts"], r["broken_in"]) for r in found}


def test_an_incident_ends_after_a_longer_gap_than_allowed(spark):
    rows = [login(0, "Failed"), login(600, "Failed", "h2"), login(1201, "Failed", None), login(1201, "Failed", None)]
    assert incidents(spark, rows) == {("1.2.3.4", 0): (2, ["h1", "h2"], False), ("1.2.3.4", 1201): (2, [], False)}


def test_a_success_counts_from_the_first_failure_to_the_gap_after_the_last(spark):
    for second, inside in [(99, False), (100, True), (500, True), (800, True), (801, False)]:
        rows = [login(100, "Failed"), login(200, "Failed"), login(second, "Accepted", "other")]
        assert incidents(spark, rows) == {("1.2.3.4", 100): (2, ["h1"], inside)}, second


def test_a_success_between_two_incidents_of_one_slot_belongs_to_the_first(spark):
    rows = [login(1, "Failed"), login(601, "Accepted"), login(602, "Failed")]
    assert incidents(spark, rows) == {("1.2.3.4", 1): (1, ["h1"], True), ("1.2.3.4", 602): (1, ["h1"], False)}


def test_the_root_cause_may_lie_in_a_request_on_another_host(spark):
    rows = [
        (at(5), "b", "ERROR", "r1", "[instance: one] late"),
        (at(5), "b", "ERROR", "r1", "[instance: one] late"),
        (at(1), "a", "ERROR", "r1", "no instance named"),
        (at(0), "a", "ERROR", "r2", "another request"),
        (at(9), "c", "INFO", "r2", "[instance: two] touched"),
        (at(3), None, "ERROR", None, "[instance: one] outside any request"),
        (at(3), "c", "INFO", None, "[instance: three] fine"),
    ]
    found = {r["instance"]: tuple(r)[1:] for r in root_causes(spark.createDataFrame(rows, EVENTS)).collect()}
    assert found == {
        "one": (4, 2, at(1), "a", "r1", "no instance named"),
        "two": (1, 1, at(0), "a", "r2", "another request"),
    }


def test_signatures_drop_brackets_ids_and_numbers(spark):
    head = "2024-03-01 10:00:00.000 7 ERROR"
    texts = [
        f"{head} api [req-1f] [instance: 2c] Lost port 80 (attempt 3)\nmore 1",
        f"{head} api  Lost port a-9-b (attempt 12) ",
        f"{head} api [open Lost",
        head,
    ]
    rows = [(at(i), "h", "ERROR", None, x) for i, x in enumerate(texts)]
    found = {(r["service"], r["signature"]): r["n_events"] for r in error_signatures(spark.createDataFrame(rows, EVENTS)).collect()}
    assert found == {("api", "Lost port # (attempt #)"): 2, ("api", "[open Lost"): 1, ("", ""): 1}


def test_largest_before_goes_on_over_task_borders_and_nulls(spark):
    values = [None, 5, 3, None, 9, 1, 9, 12, 2] * 40
    rows = spark.createDataFrame(list(enumerate(values)), "i int, v bigint").repartition(5)
    found = {r["i"]: r["largest_before"] for r in largest_before(rows, ["i"], "v").collect()}
    want, top = {}, None
    for i, v in enumerate(values):
        want[i] = top
        top = v if top is None else top if v is None else max(top, v)
    assert found == want
    assert largest_before(rows.where("i < 0"), ["i"], "v").count() == 0


def test_risers_need_both_days_and_a_rise(spark):
    day = dt.date(2024, 3, 1)
    rows = [(day, "en", "A", 5), (day, "en", "B", 5), (day + dt.timedelta(1), "en", "A", 7), (day + dt.timedelta(1), "en", "C", 2), (day + dt.timedelta(3), "en", "A", 99)]
    found = daily_risers(spark.createDataFrame(rows, "day date, domain_code string, page_title string, views bigint")).collect()
    assert sorted(map(tuple, found)) == [(day + dt.timedelta(1), 1, "en", "A", 7, 5, 2), (day + dt.timedelta(1), 2, "en", "C", 2, 0, 2)]
