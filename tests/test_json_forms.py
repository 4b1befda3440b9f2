"""JSON texts that are unusual but right: repeated names, numbers in other forms, null coordinates.

All texts are made up for the tests."""

from pyspark.sql import functions as F

from fareline.functions import jsonfields as J
from fareline.operators import ingest
from fareline.sources import event_log

REPEATED = {
    '{"a":1,"a":2.5,"b":"x"}': '{"a":2.5,"b":"x"}',
    ' {"a":1,"b":[{"z":null}],"a":null} ': '{"a":null,"b":[{"z":null}]}',
    '{"a":1,"a":2}{"c":1}': None,
    '{"a":1,"a":2},{"":1}': None,
    '{"a":1,"a":2': None,
    '{"a":1,"a":2}]': None,
    '{"a":1,"a":NaN}': None,
    "{'a':1,'a':2}": None,
    "": None,
}


def test_last_value_of_a_repeated_name_counts(spark):
    df = spark.createDataFrame([(t,) for t in REPEATED], "text string")
    both = J.with_json_object(df, "text", "doc").withColumn("same", J.exactly_one_json(F.col("text")))
    rows = both.select("text", F.to_json("doc").alias("doc"), F.to_json("same").alias("same")).collect()
    assert {r.text: r.doc for r in rows} == REPEATED
    assert {r.text: r.same for r in rows} == REPEATED


def test_events_and_posts_with_repeated_names_are_kept(spark):
    text = '{"trip_id":"t","tip_amount":1,"tip_amount":3,"timestamp":5}'
    log = spark.createDataFrame([(1, bytearray(text.encode()))], "log_offset long, payload binary")
    event = event_log.typed_events(event_log.readable(log)).first()
    assert (event.trip_id, event.tip_amount, event.timestamp) == ("t", 3.0, 5)
    assert event_log.rejects(log).isEmpty()
    posts = spark.createDataFrame([(1, "a", f"[{text},{{}}]"), (2, "a", f"[{text},3]")], "post_id long, remote_addr string, body string")
    found = ingest.explode_payloads(posts).select("post_id", "position", F.to_json("element").alias("m")).collect()
    assert [(r.post_id, r.position, r.m) for r in found] == [(1, 0, '{"timestamp":5,"tip_amount":3,"trip_id":"t"}'), (1, 1, "{}")]


def test_routing_key_keeps_the_form_of_a_number(spark):
    bodies = ['{"trip_id":1.0}', '[{"trip_id" : 1e2},{"trip_id":"1.0"},{"x":"\\"trip_id\\":7"},{"trip_id":-0.50,"n":{"trip_id":3}}]', '{"trip_id":null}', '{"trip_id":12}']
    posts = spark.createDataFrame([(i, "a", b) for i, b in enumerate(bodies)], "post_id long, remote_addr string, body string")
    keys = ingest.ingest(posts, "trip_id").orderBy("post_id", "position").collect()
    assert [r.routing_key for r in keys] == ["1.0", "1e2", '"1.0"', "null", "-0.50", "null", "12"]
