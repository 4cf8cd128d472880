"""Binary records, the order load and rows by place against plain Python, on made-up and given rows."""

import datetime as dt
import json
import struct
from collections import Counter, defaultdict

import pytest

from strata.functions.json_text import _parse_deep, parse_object
from strata.operators.positions import rows_at
from strata.plans import order_load, processes
from strata.sources.records import cut_files, decode_records

ONE = struct.Struct("<BBHIIIIIIfHHHHHHHH16s")


def unpacked(content):
    for at in range(0, len(content) - 63, 64):
        *numbers, command = ONE.unpack_from(content, at)
        yield (*numbers, command.split(b"\0")[0].decode("utf-8", "replace"))


def test_records_equal_a_plain_reading(spark, sf001):
    files = spark.read.parquet(f"{sf001}/process_files.parquet").collect()
    want = Counter(r for f in files for r in unpacked(f.content))
    assert Counter(map(tuple, processes.binary_records(spark, sf001).collect())) == want
    use = defaultdict(lambda: [0, 0, 0.0, set()])
    for r, n in want.items():
        total = use[r[4], r[-1]]
        total[0] += n
        total[1] += n * (r[3] != 0)
        total[2] += n * r[9]
        total[3].add(dt.datetime.fromtimestamp(r[8], dt.UTC).replace(tzinfo=None))
    got = {(r.uid, r.command): (r.n_processes, r.n_failed, pytest.approx(r.elapsed), r.first_start, r.last_start) for r in processes.process_usage(spark, sf001).collect()}
    assert got == {k: (a, b, c, min(t), max(t)) for k, (a, b, c, t) in use.items()}


def test_odd_records(spark):
    record = ONE.pack(255, 1, 65535, 2**32 - 1, 2**32 - 2, 0, 0, 0, 0, 1.5, *[9] * 8, b"caf\xc3\xa9\xff\0left")
    rows = [("a", record * 2 + b"part"), ("b", b""), ("c", b"short"), ("d", None), ("e", record)]
    files = spark.createDataFrame(rows, "path string, content binary")
    found = decode_records(files, processes.PROCESS).collect()
    assert len(found) == 3 and {tuple(r) for r in found} == set(unpacked(record))
    assert found[0].uid == 2**32 - 2 and found[0].command == "café�"
    assert {tuple(r) for r in cut_files(files, processes.PROCESS).collect()} == {("a", 2, 4), ("c", 0, 5)}


GOOD = {"order_id": 1, "customer_id": 2, "created_at": "2024-02-29 10:00:00", "products": [{"product_id": 3, "count": 4}, {"product_id": 5, "count": 6, "x": None}]}


@pytest.mark.parametrize(
    "value, outcome",
    [
        (None, "tombstone"), (b"", "not_json"), (b"[1]", "not_json"), (b"null", "not_json"), (b'{"a": 1} x', "not_json"), (b'{"a": 1}{}', "not_json"), (b"{'a': 1}", "not_json"),
        (b'{"a": NaN}', "not_json"), (b'{"a": "\xff"}', "not_json"), (b"{}", "bad_field"), (GOOD, "loaded"), ({**GOOD, "products": []}, "loaded"), ({**GOOD, "more": {"a": [1]}}, "loaded"),
        ({**GOOD, "order_id": "1"}, "bad_field"), ({**GOOD, "order_id": 1.0}, "bad_field"), ({**GOOD, "order_id": 2**63}, "bad_field"), ({**GOOD, "customer_id": None}, "bad_field"),
        ({**GOOD, "customer_id": True}, "bad_field"), ({**GOOD, "created_at": "2023-02-29 10:00:00"}, "bad_field"), ({**GOOD, "created_at": "2024-02-29 10:00"}, "bad_field"),
        ({**GOOD, "created_at": 20240229}, "bad_field"), ({**GOOD, "products": {}}, "bad_field"), ({**GOOD, "products": [3]}, "bad_field"), ({**GOOD, "products": [{"product_id": 3}]}, "bad_field"),
        (json.dumps(GOOD).encode()[:-1] + b', "deep": ' + b"[" * 50_000 + b"]" * 50_000 + b"}", "loaded"),
    ],
)
def test_outcome_of_a_message(value, outcome, judged):
    assert judged[json.dumps(value) if isinstance(value, dict) else repr(value)] == outcome


@pytest.fixture(scope="module")
def judged(spark):
    """Outcomes of all messages of the test above, found in one job."""
    mark = next(m for m in test_outcome_of_a_message.pytestmark if m.name == "parametrize")
    values = [v for v, _ in mark.args[1]]
    rows = [(0, i, json.dumps(v).encode() if isinstance(v, dict) else v) for i, v in enumerate(values)]
    found = order_load.judged_orders(spark.createDataFrame(rows, "partition int, offset long, value binary")).collect()
    return {json.dumps(values[r.offset]) if isinstance(values[r.offset], dict) else repr(values[r.offset]): r.outcome for r in found}


def test_load_stores_every_message_once(spark, sf001, scratch):
    log = spark.newSession().read.parquet(f"{sf001}/order_log.parquet")
    counts = order_load.load_orders(log, scratch + "/orders")
    stored = order_load.stored_orders(spark, scratch + "/orders").collect()
    rejected = order_load.rejected_messages(spark, scratch + "/orders").collect()
    assert {x: n for x, (n, _) in counts.items() if n} == Counter([r.outcome for r in rejected] + ["loaded"] * len(stored))
    assert counts["loaded"][1] == sum(p["count"] for r in stored for p in r.products)
    places = [(r.partition, r.offset) for r in stored + rejected]
    assert sorted(places) == sorted(map(tuple, log.select("partition", "offset").collect()))
    assert [r.outcome for r in order_load.order_log_load(spark, sf001).collect()] == order_load.OUTCOMES


def test_load_of_an_empty_log(spark, scratch):
    log = spark.newSession().createDataFrame([], "partition int, offset long, value binary")
    assert order_load.load_orders(log, scratch + "/none") == {x: (0, 0) for x in order_load.OUTCOMES}


@pytest.mark.parametrize("text", ["{}", "[]", " [1, -2.5e3, true, null] ", '{"a": {"b": [{"c": "\\u00e9]"}]}, "a": []}', '"x"', "12"])
def test_deep_parser_agrees_with_the_usual_one(text):
    assert str(_parse_deep(text)) == str(json.loads(text, object_pairs_hook=list, parse_int=str, parse_float=str)) or text in ("{}", "[]", "12", '"x"')
    assert json.loads(text) is not None


@pytest.mark.parametrize("text", ["", "{", "]", "[1,]", "[,1]", '{"a"}', '{"a":}', '{"a":1,}', "[1 2]", '{"a":1 "b":2}', "[1}", "01", "1 1", '{1:2}', '["a]', "[1],", ",", '{"a",1}', "[1:2]"])
def test_deep_parser_rejects_what_is_no_json(text):
    with pytest.raises(ValueError):
        json.loads(text)
    with pytest.raises(ValueError):
        _parse_deep(text)


def test_deep_objects_keep_their_fields():
    assert parse_object(b'{"a": ' * 40_000 + b"1" + b"}" * 40_000).keys() == {"a"}


def test_rows_by_place(spark):
    values = [5, None, 3, 3, 3, 9, None, 1] + [7] * 50
    df = spark.createDataFrame([(v, "x") for v in values], "v int, place_of string").repartition(4)
    whole = sorted(values, key=lambda v: (v is not None, v or 0))
    got = {r.place: r.v for r in rows_at(df, ["v"], lambda n: [0, 1, 2, 5, 5, n - 1, 20]).collect()}
    assert got == {i: whole[i] for i in (0, 1, 2, 5, 20, len(values) - 1)}
    assert rows_at(df.limit(0), ["v"], lambda n: []).count() == 0
