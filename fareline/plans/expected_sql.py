"""DuckDB SQL that states what some jobs return, over the same tables registered as views.

These are independent statements of the results, used to test the Spark jobs.
"""

# The cutoff and offset are the trip jobs' constants: 2015-03-03 00:00 at UTC-5, and five hours.
TRIP_COUNT_SQL = """
SELECT count(*)::BIGINT AS trips
FROM trip_records
WHERE epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT * 1000 + 18000000 <= 1425358800000
"""

TRIPS_IN_CUTOFF_SQL = """
SELECT *,
       epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT * 1000 + 18000000 AS pickup_ms,
       epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT * 1000 + 18000000 AS dropoff_ms
FROM trip_records
WHERE epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT * 1000 + 18000000 <= 1425358800000
"""

STATS_LATEST_SQL = """
SELECT window_end, tip_percent, run_id, batch_id, written_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY written_at DESC, run_id DESC, batch_id DESC) AS rn
  FROM tip_stats_writes
) WHERE rn = 1
"""

TIP_PERCENT_SERIES_SQL = """
WITH cur AS (""" + STATS_LATEST_SQL + """),
usable AS (
  SELECT window_end, CASE WHEN tip_percent IS NULL OR isnan(tip_percent) THEN NULL ELSE tip_percent END AS v FROM cur
)
SELECT (window_end // 3600000) * 3600000 AS bucket, avg(v) AS tip_percent, count(v)::BIGINT AS windows
FROM usable GROUP BY 1
"""

# Recorded lines that are one JSON object with an integer timestamp, in file then line order.
_COUNTED_LINES = """
SELECT recording, file_name, line_no, (line::JSON ->> 'timestamp')::BIGINT AS timestamp
FROM recorded_lines
WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT'
  AND json_type(line::JSON, '$.timestamp') IN ('BIGINT', 'UBIGINT')
"""

REBASE_FIRST_EVENT_SQL = """
WITH c AS (""" + _COUNTED_LINES + """)
SELECT recording, arg_min(timestamp, (file_name, line_no)) AS first_timestamp,
       1796230800000 - 43200000 - arg_min(timestamp, (file_name, line_no)) AS shift_ms
FROM c GROUP BY recording
"""

REBASE_PERIOD_ALIGNED_SQL = """
WITH c AS (""" + _COUNTED_LINES + """),
f AS (SELECT recording, arg_min(timestamp, (file_name, line_no)) AS first_timestamp FROM c GROUP BY recording)
SELECT recording, first_timestamp,
       ((1796230800000 - 43200000) // 86400000 - first_timestamp // 86400000 - 1) * 86400000 AS shift_ms,
       (1796230800000 - 43200000) - ((1796230800000 - 43200000) // 86400000 - first_timestamp // 86400000 - 1) * 86400000
         AS start_original
FROM f
"""

ORDER_VIOLATIONS_SQL = """
WITH c AS (""" + _COUNTED_LINES + """),
p AS (SELECT *, lag(timestamp) OVER (PARTITION BY recording ORDER BY file_name, line_no) AS previous_timestamp FROM c)
SELECT recording, file_name, line_no, timestamp, previous_timestamp FROM p WHERE timestamp < previous_timestamp
"""

# Lines that are one JSON object, numbered per recording in file then line order.
_OBJECT_LINES = """
SELECT recording, file_name, line_no, line::JSON AS doc
FROM recorded_lines
WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT'
"""

FIRST_N_EVENTS_SQL = """
WITH k AS (""" + _OBJECT_LINES + """),
r AS (SELECT *, row_number() OVER (PARTITION BY recording ORDER BY file_name, line_no) AS rn FROM k)
SELECT recording, file_name, line_no,
       CASE WHEN json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN (doc ->> 'timestamp')::BIGINT END AS timestamp,
       CASE WHEN json_type(doc, '$.trip_id') = 'VARCHAR' THEN doc ->> 'trip_id' END AS trip_id
FROM r WHERE rn <= 1000
"""

SEEK_FROM_TIME_SQL = """
WITH c AS (""" + _COUNTED_LINES + """),
f AS (SELECT recording, arg_min(timestamp, (file_name, line_no)) AS first_timestamp FROM c GROUP BY recording),
s AS (SELECT recording, ((1796230800000 - 43200000) // 86400000 - first_timestamp // 86400000 - 1) * 86400000 AS shift_ms FROM f),
st AS (
  SELECT c.recording, min((c.file_name, c.line_no)) FILTER (WHERE c.timestamp + s.shift_ms >= 1796230800000 - 43200000) AS start
  FROM c JOIN s USING (recording) GROUP BY c.recording
)
SELECT st.recording, st.start[1] AS file_name, st.start[2] AS line_no,
       count(*) FILTER (WHERE st.start IS NULL OR (c.file_name, c.line_no) < st.start)::BIGINT AS skipped,
       count(*) FILTER (WHERE st.start IS NOT NULL AND (c.file_name, c.line_no) >= st.start)::BIGINT AS emitted
FROM st JOIN c USING (recording)
GROUP BY st.recording, st.start
"""

# A body is ingestible when it is one JSON object, or an array whose elements are all objects.
PAYLOAD_REJECTS_SQL = """
SELECT post_id, received_at, remote_addr, body
FROM gateway_posts
WHERE NOT (CASE
  WHEN NOT json_valid(body) THEN false
  WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN true
  WHEN json_type(TRY_CAST(body AS JSON)) = 'ARRAY' THEN coalesce(
    list_bool_and(list_transform(json_extract(TRY_CAST(body AS JSON), '$[*]'), lambda e: json_type(e) = 'OBJECT')), true)
  ELSE false END)
"""

# Every field typed strictly: integers only for bigint columns, any number for doubles, strings for text.
SCAN_RECORDED_EVENTS_SQL = """
WITH k AS (""" + _OBJECT_LINES + """)
SELECT recording, file_name, line_no,
  CASE WHEN json_type(doc, '$.event_type') = 'VARCHAR' THEN doc ->> 'event_type' END AS event_type,
  CASE WHEN json_type(doc, '$.trip_id') = 'VARCHAR' THEN doc ->> 'trip_id' END AS trip_id,
  CASE WHEN json_type(doc, '$.trip_fraction') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (doc ->> 'trip_fraction')::DOUBLE END AS trip_fraction,
  CASE WHEN json_type(doc, '$.trip_duration_minutes') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (doc ->> 'trip_duration_minutes')::DOUBLE END AS trip_duration_minutes,
  CASE WHEN json_type(doc, '$.VendorID') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(doc ->> 'VendorID' AS BIGINT) END AS VendorID,
  CASE WHEN json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(doc ->> 'timestamp' AS BIGINT) END AS timestamp,
  CASE WHEN json_type(doc, '$.passenger_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(doc ->> 'passenger_count' AS BIGINT) END AS passenger_count,
  CASE WHEN json_type(doc, '$.trip_distance') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (doc ->> 'trip_distance')::DOUBLE END AS trip_distance,
  CASE WHEN json_type(doc, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (doc ->> 'lat')::DOUBLE END AS lat,
  CASE WHEN json_type(doc, '$.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (doc ->> 'lon')::DOUBLE END AS lon,
  CASE WHEN json_type(doc, '$.RateCodeID') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(doc ->> 'RateCodeID' AS BIGINT) END AS RateCodeID,
  CASE WHEN json_type(doc, '$.store_and_fwd_flag') = 'VARCHAR' THEN doc ->> 'store_and_fwd_flag' END AS store_and_fwd_flag,
  CASE WHEN json_type(doc, '$.payment_type') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(doc ->> 'payment_type' AS BIGINT) END AS payment_type,
  CASE WHEN json_type(doc, '$.fare_amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (doc ->> 'fare_amount')::DOUBLE END AS fare_amount,
  CASE WHEN json_type(doc, '$.extra') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (doc ->> 'extra')::DOUBLE END AS extra,
  CASE WHEN json_type(doc, '$.mta_tax') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (doc ->> 'mta_tax')::DOUBLE END AS mta_tax,
  CASE WHEN json_type(doc, '$.tip_amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (doc ->> 'tip_amount')::DOUBLE END AS tip_amount,
  CASE WHEN json_type(doc, '$.tolls_amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (doc ->> 'tolls_amount')::DOUBLE END AS tolls_amount,
  CASE WHEN json_type(doc, '$.improvement_surcharge') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (doc ->> 'improvement_surcharge')::DOUBLE END AS improvement_surcharge,
  CASE WHEN json_type(doc, '$.total_amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (doc ->> 'total_amount')::DOUBLE END AS total_amount,
  CASE WHEN json_type(doc, '$.timestamp_str') = 'VARCHAR' THEN doc ->> 'timestamp_str' END AS timestamp_str
FROM k
"""

# CSV data lines that do not fit the 19-column trip schema.  Line 1 of a file, and any line equal
# to it, is a header; a leading byte-order mark and one trailing carriage return are ignored.
TRIP_CSV_REJECTS_SQL = """
WITH c AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') AS clean
  FROM trip_csv_lines
),
h AS (SELECT file_name, clean AS header FROM c WHERE line_no = 1),
d AS (
  SELECT c.file_name, c.line_no, c.line,
         list_transform(string_split(c.clean, ','), lambda x: regexp_replace(x, '^"(.*)"$', '\\1')) AS f
  FROM c LEFT JOIN h USING (file_name)
  WHERE c.line_no <> 1 AND c.clean <> '' AND (h.header IS NULL OR c.clean <> h.header)
)
SELECT file_name, line_no, line FROM d
WHERE len(f) <> 19 OR NOT (
  (trim(f[1]) = '' OR (regexp_full_match(trim(f[1]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[1]) AS INTEGER) IS NOT NULL))
  AND (trim(f[2]) = '' OR (regexp_full_match(trim(f[2]), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_STRPTIME(trim(f[2]), '%Y-%m-%d %H:%M:%S') IS NOT NULL))
  AND (trim(f[3]) = '' OR (regexp_full_match(trim(f[3]), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_STRPTIME(trim(f[3]), '%Y-%m-%d %H:%M:%S') IS NOT NULL))
  AND (trim(f[4]) = '' OR (regexp_full_match(trim(f[4]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[4]) AS INTEGER) IS NOT NULL))
  AND (trim(f[5]) = '' OR regexp_full_match(trim(f[5]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
  AND (trim(f[6]) = '' OR regexp_full_match(trim(f[6]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
  AND (trim(f[7]) = '' OR regexp_full_match(trim(f[7]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
  AND (trim(f[8]) = '' OR (regexp_full_match(trim(f[8]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[8]) AS INTEGER) IS NOT NULL))
  AND (trim(f[10]) = '' OR regexp_full_match(trim(f[10]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
  AND (trim(f[11]) = '' OR regexp_full_match(trim(f[11]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
  AND (trim(f[12]) = '' OR (regexp_full_match(trim(f[12]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[12]) AS INTEGER) IS NOT NULL))
  AND (trim(f[13]) = '' OR regexp_full_match(trim(f[13]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
  AND (trim(f[14]) = '' OR regexp_full_match(trim(f[14]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
  AND (trim(f[15]) = '' OR regexp_full_match(trim(f[15]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
  AND (trim(f[16]) = '' OR regexp_full_match(trim(f[16]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
  AND (trim(f[17]) = '' OR regexp_full_match(trim(f[17]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
  AND (trim(f[18]) = '' OR regexp_full_match(trim(f[18]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
  AND (trim(f[19]) = '' OR regexp_full_match(trim(f[19]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
)
"""

# CSV data lines as typed trips: a field that is empty or not a valid literal of its column is NULL.
SCAN_TRIPS_CSV_SQL = """
WITH c AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') AS clean
  FROM trip_csv_lines
),
h AS (SELECT file_name, clean AS header FROM c WHERE line_no = 1),
d AS (
  SELECT c.file_name, c.line_no, c.line,
         list_transform(string_split(c.clean, ','), lambda x: regexp_replace(x, '^"(.*)"$', '\\1')) AS f
  FROM c LEFT JOIN h USING (file_name)
  WHERE c.line_no <> 1 AND c.clean <> '' AND (h.header IS NULL OR c.clean <> h.header)
)
SELECT file_name, line_no,
  CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS INTEGER) END AS VendorID,
  CASE WHEN regexp_full_match(trim(f[2]), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(trim(f[2]), '%Y-%m-%d %H:%M:%S') END AS tpep_pickup_datetime,
  CASE WHEN regexp_full_match(trim(f[3]), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(trim(f[3]), '%Y-%m-%d %H:%M:%S') END AS tpep_dropoff_datetime,
  CASE WHEN regexp_full_match(trim(f[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[4]) AS INTEGER) END AS passenger_count,
  CASE WHEN regexp_full_match(trim(f[5]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[5]) AS DOUBLE) END AS trip_distance,
  CASE WHEN regexp_full_match(trim(f[6]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[6]) AS DOUBLE) END AS pickup_longitude,
  CASE WHEN regexp_full_match(trim(f[7]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[7]) AS DOUBLE) END AS pickup_latitude,
  CASE WHEN regexp_full_match(trim(f[8]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[8]) AS INTEGER) END AS RateCodeID,
  CASE WHEN trim(f[9]) <> '' THEN trim(f[9]) END AS store_and_fwd_flag,
  CASE WHEN regexp_full_match(trim(f[10]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[10]) AS DOUBLE) END AS dropoff_longitude,
  CASE WHEN regexp_full_match(trim(f[11]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[11]) AS DOUBLE) END AS dropoff_latitude,
  CASE WHEN regexp_full_match(trim(f[12]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[12]) AS INTEGER) END AS payment_type,
  CASE WHEN regexp_full_match(trim(f[13]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[13]) AS DOUBLE) END AS fare_amount,
  CASE WHEN regexp_full_match(trim(f[14]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[14]) AS DOUBLE) END AS extra,
  CASE WHEN regexp_full_match(trim(f[15]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[15]) AS DOUBLE) END AS mta_tax,
  CASE WHEN regexp_full_match(trim(f[16]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[16]) AS DOUBLE) END AS tip_amount,
  CASE WHEN regexp_full_match(trim(f[17]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[17]) AS DOUBLE) END AS tolls_amount,
  CASE WHEN regexp_full_match(trim(f[18]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[18]) AS DOUBLE) END AS improvement_surcharge,
  CASE WHEN regexp_full_match(trim(f[19]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[19]) AS DOUBLE) END AS total_amount
FROM d
"""

# Routing keys when keying on trip_id: the JSON text of the field, "null" when missing.
ROUTING_KEY_BY_TRIP_SQL = """
WITH p AS (
  SELECT post_id, CASE WHEN json_valid(body) THEN TRY_CAST(body AS JSON) END AS j FROM gateway_posts
),
e AS (
  SELECT post_id,
         CASE WHEN json_type(j) = 'OBJECT' THEN [j] WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]') END AS els
  FROM p WHERE j IS NOT NULL
),
accepted AS (
  SELECT * FROM e
  WHERE els IS NOT NULL AND coalesce(list_bool_and(list_transform(els, lambda x: json_type(x) = 'OBJECT')), true)
)
SELECT post_id, (t.i - 1)::INTEGER AS position, coalesce(json_extract(els[t.i], '$.trip_id')::VARCHAR, 'null') AS routing_key
FROM accepted, range(1, len(els) + 1) AS t(i)
"""

# Event-log records as text (NULL when the bytes are not valid UTF-8) and the readable ones as JSON.
_LOG_TEXT = """
SELECT log_offset, try(decode(payload)) AS text FROM event_log
"""
_READABLE_LOG = """
SELECT log_offset, TRY_CAST(text AS JSON) AS doc FROM (""" + _LOG_TEXT + """)
WHERE text IS NOT NULL AND json_valid(text) AND json_type(TRY_CAST(text AS JSON)) = 'OBJECT'
"""


def _lenient_number(path: str, sql_type: str) -> str:
    """A JSON number, or a number written as text, cast to ``sql_type``; NULL otherwise."""
    return (
        f"CASE WHEN json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') "
        f"THEN TRY_CAST(json_extract_string(doc, '{path}') AS {sql_type}) END"
    )


def _text(path: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') = 'VARCHAR' THEN json_extract_string(doc, '{path}') END"


def _strict_number(path: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(doc, '{path}')::DOUBLE END"


_EVENT_TIME = "coalesce(" + _lenient_number("$.timestamp", "BIGINT") + ", 0)"

EVENT_LOG_REJECTS_SQL = """
SELECT log_offset, CASE WHEN text IS NULL THEN 'encoding' ELSE 'syntax' END AS reason
FROM (""" + _LOG_TEXT + """)
WHERE text IS NULL OR NOT (json_valid(text) AND coalesce(json_type(TRY_CAST(text AS JSON)) = 'OBJECT', false))
"""

EVENT_COUNTS_SQL = """
SELECT event_type, count(*)::BIGINT AS events
FROM (SELECT """ + _text("$.event_type") + """ AS event_type FROM (""" + _READABLE_LOG + """))
WHERE event_type IS NOT NULL
GROUP BY event_type ORDER BY event_type LIMIT 5
"""

DROPOFF_EVENTS_SQL = """
SELECT log_offset, """ + _text("$.trip_id") + """ AS trip_id, """ + _EVENT_TIME + """ AS timestamp
FROM (""" + _READABLE_LOG + """)
WHERE """ + _text("$.event_type") + """ = 'dropoff'
"""

LATEST_EVENTS_SQL = """
SELECT log_offset, """ + _EVENT_TIME + """ AS timestamp, """ + _text("$.event_type") + """ AS event_type,
       """ + _text("$.trip_id") + """ AS trip_id, """ + _strict_number("$.location.lat") + """ AS lat,
       """ + _strict_number("$.location.lon") + """ AS lon
FROM (""" + _READABLE_LOG + """)
ORDER BY timestamp DESC, log_offset DESC LIMIT 500
"""

# Per-trip increments of running tip and total, in whole millionths, ordered by time then offset.
_DELTA_MICROS = """
WITH k AS (
  SELECT log_offset, """ + _text("$.trip_id") + """ AS trip_id, """ + _EVENT_TIME + """ AS timestamp,
         round(coalesce(""" + _lenient_number("$.tip_amount", "DOUBLE") + """, 0) * 1000000)::BIGINT AS tip_m,
         round(coalesce(""" + _lenient_number("$.total_amount", "DOUBLE") + """, 0) * 1000000)::BIGINT AS total_m
  FROM (""" + _READABLE_LOG + """)
)
SELECT log_offset, trip_id, timestamp,
       tip_m - coalesce(lag(tip_m) OVER w, 0) AS tip_d,
       total_m - coalesce(lag(total_m) OVER w, 0) AS total_d
FROM k WHERE trip_id IS NOT NULL
WINDOW w AS (PARTITION BY trip_id ORDER BY timestamp, log_offset)
"""

TRIP_DELTAS_SQL = """
SELECT log_offset, trip_id, timestamp, tip_d::DOUBLE / 1000000.0::DOUBLE AS tip_delta,
       total_d::DOUBLE / 1000000.0::DOUBLE AS total_delta
FROM (""" + _DELTA_MICROS + """)
"""

_WINDOW_MICROS = """
SELECT (timestamp // 15000 + 1) * 15000 AS timestamp, sum(tip_d) AS t, sum(total_d) AS s
FROM (""" + _DELTA_MICROS + """) GROUP BY 1
"""

WINDOW_DELTA_SUMS_SQL = """
SELECT timestamp, t::DOUBLE / 1000000.0::DOUBLE AS tip_sum, s::DOUBLE / 1000000.0::DOUBLE AS total_sum
FROM (""" + _WINDOW_MICROS + """)
"""

TIP_PERCENT_SQL = """
SELECT timestamp, CASE WHEN s - t <> 0 THEN 100.0::DOUBLE * t::DOUBLE / (s - t)::DOUBLE END AS tip_percent
FROM (""" + _WINDOW_MICROS + """)
"""

# The statistics stream's rules over the whole log in offset order: increments per trip in arrival
# order, the watermark (largest earlier timestamp minus one second) and whether a record's window
# had already closed.
_STREAM_RECORDS = """
WITH k AS (
  SELECT log_offset, """ + _text("$.trip_id") + """ AS trip_id, """ + _EVENT_TIME + """ AS timestamp,
         round(coalesce(""" + _lenient_number("$.tip_amount", "DOUBLE") + """, 0) * 1000000)::BIGINT AS tip_m,
         round(coalesce(""" + _lenient_number("$.total_amount", "DOUBLE") + """, 0) * 1000000)::BIGINT AS total_m
  FROM (""" + _READABLE_LOG + """)
),
d AS (
  SELECT log_offset, trip_id, timestamp,
         tip_m - coalesce(lag(tip_m) OVER w, 0) AS tip_d,
         total_m - coalesce(lag(total_m) OVER w, 0) AS total_d,
         max(timestamp) OVER (ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS watermark
  FROM k WHERE trip_id IS NOT NULL
  WINDOW w AS (PARTITION BY trip_id ORDER BY log_offset)
)
SELECT *, (timestamp // 15000 + 1) * 15000 AS window_end,
       coalesce((timestamp // 15000 + 1) * 15000 - 1 <= watermark, false) AS late
FROM d
"""

STREAM_TRIP_DELTAS_SQL = """
SELECT log_offset, trip_id, timestamp, tip_d::DOUBLE / 1000000.0::DOUBLE AS tip_delta,
       total_d::DOUBLE / 1000000.0::DOUBLE AS total_delta
FROM (""" + _STREAM_RECORDS + """)
"""

STREAM_LATE_DATA_SQL = """
SELECT log_offset, trip_id, timestamp, tip_d::DOUBLE / 1000000.0::DOUBLE AS tip_delta,
       total_d::DOUBLE / 1000000.0::DOUBLE AS total_delta, watermark
FROM (""" + _STREAM_RECORDS + """) WHERE late
"""

STREAM_TIP_STATISTICS_SQL = """
SELECT window_end AS timestamp,
       CASE WHEN sum(total_d) - sum(tip_d) <> 0
            THEN 100.0::DOUBLE * sum(tip_d)::DOUBLE / (sum(total_d) - sum(tip_d))::DOUBLE END AS tip_percent
FROM (""" + _STREAM_RECORDS + """) WHERE NOT late
GROUP BY window_end
"""

SORT_EVENTS_SQL = """
SELECT log_offset, timestamp, row_number() OVER (ORDER BY timestamp, log_offset) AS position
FROM (SELECT log_offset, """ + _EVENT_TIME + """ AS timestamp FROM (""" + _READABLE_LOG + """))
"""

RECORDED_SKIPS_SQL = """
SELECT recording,
       count(*) FILTER (WHERE NOT coalesce(json_valid(line) AND json_type(TRY_CAST(line AS JSON)) = 'OBJECT', false))::BIGINT
         AS skipped
FROM recorded_lines GROUP BY recording
"""


def _cell(value: str, low: float, span: float, bits: int) -> str:
    """SQL for a coordinate's geohash cell index: floor on the grid, corrected against the exact edges."""
    width = span / (1 << bits)
    guess = f"floor(({value} - ({low})) / {width!r})::BIGINT"
    fixed = (
        f"({guess} + CASE WHEN ({low}) + ({guess} + 1) * {width!r} <= {value} THEN 1 ELSE 0 END"
        f" - CASE WHEN ({low}) + {guess} * {width!r} > {value} THEN 1 ELSE 0 END)"
    )
    return f"least(greatest({fixed}, 0), {(1 << bits) - 1})"


# Precision-7 geohash of each readable record's point: 18 longitude and 17 latitude bits,
# interleaved longitude first, spelled in base 32 (0123456789bcdefghjkmnpqrstuvwxyz).
GEOHASH_CELLS_SQL = """
WITH p AS (
  SELECT log_offset, """ + _strict_number("$.location.lat") + """ AS lat, """ + _strict_number("$.location.lon") + """ AS lon
  FROM (""" + _READABLE_LOG + """)
),
c AS (
  SELECT log_offset, lat, lon,
         CASE WHEN lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 THEN """ + _cell("lon", -180.0, 360.0, 18) + """ END AS x,
         CASE WHEN lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 THEN """ + _cell("lat", -90.0, 180.0, 17) + """ END AS y
  FROM p
),
code AS (
  SELECT log_offset, lat, lon,
         list_sum(list_transform(range(35), lambda b: CASE WHEN b % 2 = 0
             THEN ((x >> (17 - b // 2)) & 1) << (34 - b)
             ELSE ((y >> (16 - b // 2)) & 1) << (34 - b) END)) AS code
  FROM c
)
SELECT log_offset, lat, lon,
       CASE WHEN code IS NOT NULL THEN list_aggregate(list_transform(range(7), lambda i:
           substr('0123456789bcdefghjkmnpqrstuvwxyz', ((code::BIGINT >> (5 * (6 - i))) & 31)::INTEGER + 1, 1)), 'string_agg', '') END
         AS geohash
FROM code
"""
