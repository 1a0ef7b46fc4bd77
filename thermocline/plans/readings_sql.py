"""DuckDB statements stating what the reading-line jobs return.

They run over the raw tables registered as views under their own names and
serve as independent checks of the Spark jobs in :mod:`thermocline.plans.readings`
(row order is not part of any result).  Shared pieces are composed from the
``READINGS`` prefix, which parses lines with the same rules as the jobs.
"""

# Parsed lines: ``checked`` keeps every raw line with an ``ok`` flag,
# ``readings`` the valid ones as typed readings.
READINGS = r"""
WITH split AS (
  SELECT line_seq, arrived_at, source, line_no, value,
         split_part(value, ',', 1) AS f1,
         trim(split_part(value, ',', 2), ' ' || chr(9) || chr(13)) AS f2,
         trim(split_part(value, ',', 3), ' ' || chr(9) || chr(13)) AS f3,
         len(string_split(value, ',')) AS nf
  FROM reading_lines
), checked AS (
  SELECT *, coalesce(nf >= 3
      AND regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL
      AND regexp_full_match(f3, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity')
      AND TRY_CAST(f3 AS DOUBLE) IS NOT NULL, false) AS ok
  FROM split
), readings AS (
  SELECT line_seq, arrived_at, source, line_no, f1 AS id,
         TRY_CAST(f2 AS BIGINT) AS timestamp, TRY_CAST(f3 AS DOUBLE) AS temperature
  FROM checked WHERE ok
)"""

VALID_READINGS_SQL = READINGS + """
SELECT line_seq, id, timestamp, temperature FROM readings"""

REJECTED_LINES_SQL = READINGS + """
SELECT line_seq, value FROM checked WHERE NOT ok"""

SOURCE_VALIDATION_SQL = READINGS + """
SELECT source, count(*) AS lines, count(*) FILTER (WHERE ok) AS valid,
       count(*) FILTER (WHERE NOT ok) AS invalid,
       min(line_no) FILTER (WHERE NOT ok) AS first_bad_line
FROM checked GROUP BY source"""

LINE_LENGTHS_SQL = """
SELECT line_seq, CAST(length(value) AS INTEGER) AS length FROM reading_lines"""

# Fields after dropping trailing empty ones: '' gives [''], only commas give [].
LINE_FIELDS_SQL = """
WITH a AS (
  SELECT line_seq, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
                        ELSE string_split(rtrim(value, ','), ',') END AS arr
  FROM reading_lines
), s AS (SELECT line_seq, arr, generate_subscripts(arr, 1) AS i FROM a)
SELECT line_seq, CAST(i AS INTEGER) AS pos, arr[i] AS field FROM s"""

LINES_WITHOUT_SENSOR_1_SQL = """
SELECT line_seq, value FROM reading_lines WHERE split_part(value, ',', 1) <> 'sensor_1'"""

READINGS_PER_ID_ONE_PARTITION_SQL = READINGS + """
SELECT id, count(*) AS n_rows, CAST(1 AS INTEGER) AS n_partitions FROM readings GROUP BY id"""

HIGH = "(temperature > 30.0 AND NOT isnan(temperature))"

HIGH_LOW_TAGS_SQL = READINGS + f"""
SELECT line_seq, id, timestamp, temperature, CASE WHEN {HIGH} THEN 'high' ELSE 'low' END AS tag
FROM readings"""

CONNECTED_WARNINGS_SQL = READINGS + f"""
SELECT CASE WHEN {HIGH} THEN id END AS id, temperature,
       CASE WHEN {HIGH} THEN 'high warning' ELSE 'normal' END AS status
FROM readings"""

BRANCH_OUTPUTS_SQL = READINGS + f"""
SELECT CASE WHEN {HIGH} THEN 'high' ELSE 'low' END AS label, line_seq, id, timestamp,
       temperature, CAST(NULL AS VARCHAR) AS status FROM readings
UNION ALL
SELECT 'connect', line_seq, CASE WHEN {HIGH} THEN id END, CAST(NULL AS BIGINT), temperature,
       CASE WHEN {HIGH} THEN 'high warning' ELSE 'normal' END FROM readings"""

TEMPERATURE_ROUTES_SQL = READINGS + f"""
SELECT CASE WHEN {HIGH} THEN 'highTemp' ELSE 'lowTemp' END AS route,
       line_seq, id, timestamp, temperature FROM readings"""

SENSOR_1_SELECTION_SQL = READINGS + """
SELECT id, temperature FROM readings WHERE id = 'sensor_1'"""

SENSOR_6_SELECTION_SQL = READINGS + """
SELECT id, temperature AS temp FROM readings WHERE id = 'sensor_6'"""

SENSOR_6_CSV_ROWS_SQL = READINGS + """
SELECT id, temperature FROM readings WHERE id = 'sensor_6'"""

COUNT_AVG_PER_ID_SQL = READINGS + """
SELECT id, count(id) AS cnt, avg(temperature) AS avgTemp FROM readings GROUP BY id"""

# --- windows ---------------------------------------------------------------

MEAN_PER_ID_SQL = READINGS + """
SELECT id, avg(temperature) AS "avgTemp" FROM readings GROUP BY id"""

PROCESSING_TIME_20S_COUNTS_SQL = READINGS + """
, w AS (SELECT id, epoch_us(arrived_at) // 20000000 AS b FROM readings)
SELECT id, make_timestamp(b * 20000000) AS window_start,
       make_timestamp((b + 1) * 20000000) AS window_end, count(*) AS cnt
FROM w GROUP BY id, b"""

PROCESSING_TIME_15S_END_MS_SQL = READINGS + """
, w AS (SELECT id, epoch_us(arrived_at) // 15000000 AS b FROM readings)
SELECT id, (b + 1) * 15000 AS window_end_ms, count(*) AS cnt FROM w GROUP BY id, b"""

EVENT_WINDOWS = """
, ew AS (SELECT *, CAST(floor(timestamp / 15.0) AS BIGINT) * 15 AS ws FROM readings)"""

EVENT_TIME_15S_COUNT_AVG_SQL = READINGS + EVENT_WINDOWS + """
SELECT id, make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + 15) * 1000000) AS window_end,
       count(*) AS cnt, avg(temperature) AS avg_temp
FROM ew GROUP BY id, ws"""

COLDEST_PER_15S_WINDOW_SQL = READINGS + EVENT_WINDOWS + """
, r AS (SELECT *, row_number() OVER (PARTITION BY id, ws ORDER BY temperature, line_seq) AS rn
        FROM ew)
SELECT id, make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + 15) * 1000000) AS window_end, line_seq, timestamp, temperature
FROM r WHERE rn = 1"""

EVENT_TIMER_FIRES_SQL = READINGS + """
SELECT DISTINCT id, make_timestamp((timestamp + 10) * 1000000) AS fire_time FROM readings"""

# --- per-key running results -----------------------------------------------------

RUN = "PARTITION BY id ORDER BY line_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

RUNNING_BEST_READING_SQL = READINGS + f"""
, b AS (SELECT line_seq, id, max({{'t': temperature, 'ns': -line_seq}}) OVER ({RUN}) AS best
        FROM readings)
SELECT b.line_seq, b.id, -b.best.ns AS best_seq, r.timestamp, r.temperature
FROM b JOIN readings r ON r.line_seq = -b.best.ns"""

RUNNING_MAX_FIRST_TIMESTAMP_SQL = READINGS + f"""
SELECT line_seq, id, first_value(timestamp) OVER ({RUN}) AS timestamp,
       max(temperature) OVER ({RUN}) AS temperature FROM readings"""

RUNNING_MAX_OWN_TIMESTAMP_SQL = READINGS + f"""
SELECT line_seq, id, timestamp, max(temperature) OVER ({RUN}) AS temperature FROM readings"""

RUNNING_COUNT_PER_ID_SQL = READINGS + """
SELECT line_seq, id, row_number() OVER (PARTITION BY id ORDER BY line_seq) AS n FROM readings"""

RUNNING_COUNT_ALL_SQL = READINGS + """
SELECT line_seq, row_number() OVER (ORDER BY line_seq) AS n FROM readings"""

RECENT_TEN_TEMPERATURES_SQL = READINGS + """
SELECT line_seq, id,
       coalesce(list(temperature) OVER (PARTITION BY id ORDER BY line_seq
                                        ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
                []::DOUBLE[]) AS history
FROM readings"""

JUMPS_OF_TEN_SQL = READINGS + """
, p AS (SELECT line_seq, id, lag(temperature) OVER (PARTITION BY id ORDER BY line_seq) AS previous,
               temperature AS current FROM readings)
SELECT line_seq, id, previous, current FROM p
WHERE previous IS NOT NULL AND NOT isnan(abs(current - previous))
  AND abs(current - previous) >= 10.0"""

# A NaN neither falls nor is fallen below.
WARMING_PHASES_SQL = READINGS + f"""
, p AS (SELECT *, lag(temperature) OVER (PARTITION BY id ORDER BY line_seq) AS before FROM readings)
, k AS (SELECT *, count(*) FILTER (WHERE temperature < before AND NOT isnan(temperature) AND NOT isnan(before)) OVER ({RUN}) AS phase FROM p)
SELECT id, min(line_seq) AS first_seq, max(line_seq) AS last_seq, arg_min(arrived_at, line_seq) AS started_at,
       arg_max(arrived_at, line_seq) AS ended_at, count(*) AS readings, arg_min(temperature, line_seq) AS start_temperature,
       arg_max(temperature, line_seq) AS end_temperature
FROM k GROUP BY id, phase"""

EVERY_SECOND_MEAN_OF_TEN_SQL = READINGS + """
, k AS (SELECT line_seq, id, row_number() OVER (PARTITION BY id ORDER BY line_seq) AS k,
               avg(temperature) OVER (PARTITION BY id ORDER BY line_seq
                                      ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS avg_temp
        FROM readings)
SELECT line_seq, id, k, avg_temp FROM k WHERE k % 2 = 0"""

COUNT_AVG_CHANGELOG_SQL = READINGS + f"""
, s AS (SELECT line_seq, id, row_number() OVER (PARTITION BY id ORDER BY line_seq) AS cnt,
               sum(temperature) OVER ({RUN}) AS s_new,
               coalesce(sum(temperature) OVER (PARTITION BY id ORDER BY line_seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS s_old
        FROM readings)
SELECT line_seq, CAST(1 AS INTEGER) AS msg_no, false AS is_add, id, cnt - 1 AS cnt,
       s_old / (cnt - 1) AS avg_temp FROM s WHERE cnt > 1
UNION ALL
SELECT line_seq, CAST(CASE WHEN cnt = 1 THEN 1 ELSE 2 END AS INTEGER), true, id, cnt,
       s_new / cnt FROM s"""

# --- watermarks and lateness ---------------------------------------------------------

SEEN = "ORDER BY line_seq ROWS BETWEEN UNBOUNDED PRECEDING AND {end}"

BOUNDED_WATERMARK_SQL = READINGS + f"""
SELECT line_seq, make_timestamp(timestamp * 1000000) AS event_time,
       make_timestamp(max(timestamp) OVER ({SEEN.format(end='CURRENT ROW')}) * 1000000 - 2000000)
         AS watermark
FROM readings"""

ASCENDING_WATERMARK_SQL = READINGS + f"""
SELECT line_seq, make_timestamp(timestamp * 1000000) AS event_time,
       make_timestamp(max(timestamp) OVER ({SEEN.format(end='CURRENT ROW')}) * 1000000 - 1000)
         AS watermark
FROM readings"""

LATENESS = READINGS + f"""
, m AS (SELECT *, max(timestamp) OVER ({SEEN.format(end='1 PRECEDING')}) - 2 AS wm,
               CAST(floor(timestamp / 15.0) AS BIGINT) * 15 + 15 AS we
        FROM readings)
, flags AS (SELECT *, coalesce(timestamp < wm, false) AS behind,
                   coalesce(we <= wm, false) AS dropped FROM m)"""

PROCESS_CONTEXT_SQL = LATENESS + """
SELECT line_seq, id, CAST(length(id) AS INTEGER) AS id_length,
       make_timestamp(timestamp * 1000000) AS event_time, arrived_at AS processing_time,
       make_timestamp(wm * 1000000) AS watermark
FROM flags"""

DROPPED_LATE_ROWS_SQL = LATENESS + """
SELECT line_seq, id, make_timestamp(timestamp * 1000000) AS event_time,
       make_timestamp(we * 1000000) AS window_end, make_timestamp(wm * 1000000) AS watermark
FROM flags WHERE dropped"""

LATENESS_PER_ID_SQL = LATENESS + """
SELECT id, count(*) AS readings, count(*) FILTER (WHERE behind) AS behind,
       count(*) FILTER (WHERE dropped) AS dropped
FROM flags GROUP BY id"""

COLDEST_KEPT_PER_15S_WINDOW_SQL = LATENESS + """
, r AS (SELECT *, row_number() OVER (PARTITION BY id, we ORDER BY temperature, line_seq) AS rn
        FROM flags WHERE NOT dropped)
SELECT id, make_timestamp((we - 15) * 1000000) AS window_start,
       make_timestamp(we * 1000000) AS window_end, line_seq, timestamp, temperature
FROM r WHERE rn = 1"""

# Position ceil(n / 2) of the temperatures on time; NaN sorts last.
WINDOW_REPORTS_SQL = LATENESS + """
SELECT id, make_timestamp((we - 15) * 1000000) AS window_start, make_timestamp(we * 1000000) AS window_end,
       count(*) FILTER (WHERE NOT dropped) AS on_time, count(*) FILTER (WHERE dropped) AS late,
       list_sort(list(temperature) FILTER (WHERE NOT dropped))[CAST(ceil(count(*) FILTER (WHERE NOT dropped) / 2.0) AS BIGINT)] AS median_temperature
FROM flags GROUP BY id, we"""

# --- timers and the relational target ------------------------------------------------

FIVE_SECOND_DEADLINES_SQL = READINGS + """
, n AS (SELECT id, line_seq, arrived_at,
               lead(arrived_at) OVER (PARTITION BY id ORDER BY line_seq) AS next_at
        FROM readings)
SELECT id, line_seq, arrived_at AS armed_at, arrived_at + INTERVAL 5 SECOND AS deadline,
       CASE WHEN next_at < arrived_at + INTERVAL 5 SECOND THEN next_at END AS cancelled_at,
       NOT coalesce(next_at < arrived_at + INTERVAL 5 SECOND, false) AS fired
FROM n"""

SENSOR_OUTAGES_SQL = READINGS + """
, n AS (SELECT id, line_seq AS last_seq, arrived_at AS silent_since,
               lead(arrived_at) OVER (PARTITION BY id ORDER BY arrived_at, line_seq) AS resumed_at
        FROM readings)
SELECT id, last_seq, silent_since, silent_since + INTERVAL 5 SECOND AS alert_at, resumed_at
FROM n WHERE resumed_at IS NULL OR resumed_at >= silent_since + INTERVAL 5 SECOND"""

LAST_FINITE_TEMPERATURE_TABLE_SQL = READINGS + """
, u AS (SELECT id, arg_max(temperature, line_seq) AS new_temp FROM readings
        WHERE NOT isnan(temperature) AND abs(temperature) <> 'inf'::DOUBLE GROUP BY id)
SELECT coalesce(t.id, u.id) AS id, coalesce(u.new_temp, t.temp) AS temp
FROM sensor_temps t FULL OUTER JOIN u ON t.id = u.id"""

RAW_LINES_SQL = """
SELECT line_seq, value FROM reading_lines"""

# Windows whose coldest reading of all isn't the coldest of those kept.
LATE_WINDOW_CORRECTIONS_SQL = f"""
WITH published AS ({COLDEST_KEPT_PER_15S_WINDOW_SQL}), whole AS ({COLDEST_PER_15S_WINDOW_SQL})
SELECT w.id, w.window_start, w.window_end, w.line_seq, w.timestamp, w.temperature,
       p.line_seq AS published_seq, p.temperature AS published_temperature
FROM whole w LEFT JOIN published p ON p.id = w.id AND p.window_start = w.window_start
WHERE p.line_seq IS DISTINCT FROM w.line_seq"""

# Each reading against the last operation on either limit when it arrived.
LIMIT_BREACHES_SQL = READINGS + r"""
, ops AS (
  SELECT sensor, lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS kind, entry_key, entry_value, issued_at, op_seq FROM state_ops
), changes AS (
  SELECT sensor, name, issued_at, op_seq, {'v': CASE WHEN kind = 'put' THEN entry_value END} AS lim
  FROM ops CROSS JOIN (SELECT unnest(['alarm_hi', 'alarm_lo']) AS name)
  WHERE kind = 'clear' OR (kind IN ('put', 'remove') AND entry_key = name)
), checked_limits AS (
  SELECT r.line_seq, r.id, c.name AS entry_key, r.temperature, arg_max(c.lim, (c.issued_at, c.op_seq)).v AS limit_value
  FROM readings r JOIN changes c ON c.sensor = r.id AND c.issued_at <= r.arrived_at
  GROUP BY ALL
)
SELECT line_seq, id, entry_key, limit_value, temperature FROM checked_limits
WHERE NOT isnan(temperature) AND NOT isnan(limit_value)
  AND CASE entry_key WHEN 'alarm_hi' THEN temperature > limit_value ELSE temperature < limit_value END"""

LINES_BY_SOURCE_SQL = r"""
WITH pieces AS (SELECT source, line_seq, string_split(value, chr(10)) AS parts FROM reading_lines),
     lines AS (SELECT source, line_seq, generate_subscripts(parts, 1) AS k, unnest(parts) AS value FROM pieces)
SELECT source, row_number() OVER (PARTITION BY source ORDER BY line_seq, k) AS pos, value FROM lines"""
