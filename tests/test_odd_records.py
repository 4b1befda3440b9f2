"""Records and files that used to end or empty a job; all rows are made up for the test."""

import pytest

from fareline.operators.deltas import trip_deltas
from fareline.sources.event_log import metered_records, readable, typed_events
from fareline.streaming import statistics as ST
from fareline.streaming.raw_archive import raw_rows

from .logdata import event, log_frame


def test_a_log_folder_is_read_whole_whatever_its_name(spark, scratch):
    log = f"{scratch}/event_log.parquet"
    rows = [event("a", 1000 + 20_000 * i, i, 2 * i) for i in range(9)]
    log_frame(spark, rows).repartition(3).write.parquet(log)
    ST.start_tip_statistics(spark, log, f"{scratch}/work").awaitTermination()
    assert ST.statistics_table(spark, f"{scratch}/work").count() == 9


def test_one_odd_amount_leaves_other_records_alone(spark):
    rows = [event("a", 1, 1, 5), event("b", 1, "NaN", 1e14), event("b", 2, "2.5", "7"), event("a", 2, 2, 9)]
    got = {r.log_offset: (r.tip_delta_micros, r.total_delta_micros) for r in trip_deltas(metered_records(log_frame(spark, rows))).collect()}
    assert got == {0: (1_000_000, 5_000_000), 3: (0, 10**20), 6: (2_500_000, 7_000_000 - 10**20), 9: (1_000_000, 4_000_000)}


def test_raw_rows_null_what_does_not_fit(spark):
    rows = [event("a", 9 * 10**18, 1, 5, location="x"), event("a", 1500, 1, 5, location={"lat": 1, "lon": 2})]
    odd, plain = raw_rows(log_frame(spark, rows)).orderBy("log_offset").collect()
    assert odd.timestamp is None and odd.location is None
    assert plain.timestamp is not None and plain.location.lat == 1


def test_integer_text_with_a_fraction_part_counts(spark):
    row = typed_events(readable(log_frame(spark, [event("a", "1500.0", 1, 5, passenger_count="x")]))).first()
    assert row.timestamp == 1500 and row.passenger_count == 0
