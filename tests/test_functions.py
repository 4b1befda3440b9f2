import pytest
from pyspark.sql import functions as F

from fareline.functions import jsonfields as J
from fareline.functions.geohash import with_geohash
from fareline.functions.timeconv import utc_text, wall_clock_to_epoch_ms


def test_geohash_known_cells(spark):
    points = [
        (57.64911, 10.40744, "u4pruyd"),
        (40.75, -73.99, "dr5ru66"),
        (0.0, 0.0, "s000000"),
        (90.0, 180.0, "zzzzzzz"),
        (-90.0, -180.0, "0000000"),
        (91.0, 0.0, None),
        (None, 1.0, None),
        (0.0, -180.5, None),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in points], "lat double, lon double")
    got = [r.geohash for r in with_geohash(df, "lat", "lon").collect()]
    assert got == [c for _, _, c in points]


def _bisect_geohash(lat, lon, precision=7):
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    lat_rng, lon_rng, bits, even = [-90.0, 90.0], [-180.0, 180.0], [], True
    while len(bits) < 5 * precision:
        rng, v = (lon_rng, lon) if even else (lat_rng, lat)
        mid = (rng[0] + rng[1]) / 2
        if v >= mid:
            bits.append(1)
            rng[0] = mid
        else:
            bits.append(0)
            rng[1] = mid
        even = not even
    return "".join(alphabet[int("".join(map(str, bits[i : i + 5])), 2)] for i in range(0, 5 * precision, 5))


def test_geohash_matches_bisection_on_edges_and_random_points(spark):
    import random

    rnd = random.Random(7)
    pts = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(300)]
    # Exact cell edges, where the upper cell must win.
    pts += [(-90 + 180 * k / 2**17, -180 + 360 * k / 2**18) for k in range(1, 300, 7)]
    pts += [(40.7 + k * 1e-9, -73.9 - k * 1e-9) for k in range(50)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    got = [(r.lat, r.lon, r.geohash) for r in with_geohash(df, "lat", "lon").collect()]
    for lat, lon, g in got:
        assert g == _bisect_geohash(lat, lon), (lat, lon)


def test_wall_clock_to_epoch_ms_and_back(spark):
    df = spark.createDataFrame([("2015-03-01 00:00:00",), ("2015-03-03 00:00:00",), (None,)], "t string")
    df = df.select(F.col("t").cast("timestamp_ntz").alias("t"))
    ms = [r.ms for r in df.select(wall_clock_to_epoch_ms(F.col("t")).alias("ms")).collect()]
    assert ms == [1425186000000, 1425358800000, None]
    text = spark.range(1).select(utc_text(F.lit(1425186000123)).alias("s")).first().s
    assert text == "2015-03-01 05:00:00"


@pytest.mark.parametrize(
    "text, is_object",
    [
        ('{"a":1}', True),
        (' \t{"a": [1, {"b": 2}]}\n', True),
        ('{"a":1} x', False),
        ('{"a":1}{"b":2}', False),
        ('{"a":1},{"b":2}', False),
        ('{"a":1}]', False),
        ("", False),
        ("3", False),
        ("[1]", False),
        ('"{}"', False),
        ("{bad", False),
        ('{"a":1', False),
        ("null", False),
    ],
)
def test_json_object_accepts_exactly_one_object(spark, text, is_object):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(J.json_object(F.col("t")).isNotNull().alias("ok")).first().ok
    assert got is is_object


def test_utf8_replacement_matches_maximal_subparts(spark):
    # Made-up byte strings with invalid UTF-8 sequences.
    samples = [b'{"a":"x\xffy"}', b"\xe2\x82", b"\xf0\x9f\x98", b"ok", b"\xed\xa0\x80x", b"\xc0\xaf"]
    df = spark.createDataFrame([(s,) for s in samples], "b binary")
    rows = df.select(J.decode_utf8(F.col("b")).alias("t"), J.is_utf8(F.col("b")).alias("v")).collect()
    for s, r in zip(samples, rows):
        assert r.t == s.decode("utf-8", "replace")
        try:
            s.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert r.v is valid


def test_typed_fields_lenient_and_strict(spark):
    df = spark.createDataFrame([('{"i": 5, "d": 1.5, "s": "7.25", "b": true, "n": null, "t": "x"}',)], "t string")
    doc = J.json_object(F.col("t"))
    r = df.select(
        J.number_field(doc, "$.s").alias("s"),
        J.number_field(doc, "$.b").alias("b"),
        J.number_field(doc, "$.n").alias("n"),
        J.strict_integer_field(doc, "$.i").alias("i"),
        J.strict_integer_field(doc, "$.d").alias("d_int"),
        J.strict_number_field(doc, "$.s").alias("s_strict"),
        J.text_field(doc, "$.t").alias("t"),
        J.text_field(doc, "$.i").alias("i_text"),
    ).first()
    assert (r.s, r.b, r.n, r.i, r.d_int, r.s_strict, r.t, r.i_text) == (7.25, None, None, 5, None, None, "x", None)
