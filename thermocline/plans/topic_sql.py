"""DuckDB statements stating what the topic jobs in :mod:`thermocline.plans.topic`
return, over ``topic_records`` and ``sensor_temps`` registered as views.
Arrival order on the topic is (offset, partition)."""

# Valid messages of topic 'sensor': non-null UTF-8 bodies that parse as
# readings under the reading-line rules.
MESSAGES = r"""
WITH bodies AS (
  SELECT partition, "offset", try(decode(value)) AS body
  FROM topic_records WHERE topic = 'sensor' AND value IS NOT NULL
), split AS (
  SELECT partition, "offset", split_part(body, ',', 1) AS f1,
         trim(split_part(body, ',', 2), ' ' || chr(9) || chr(13)) AS f2,
         trim(split_part(body, ',', 3), ' ' || chr(9) || chr(13)) AS f3,
         len(string_split(body, ',')) AS nf
  FROM bodies WHERE body IS NOT NULL
), valid AS (
  SELECT partition, "offset", f1 AS id, TRY_CAST(f2 AS BIGINT) AS timestamp,
         TRY_CAST(f3 AS DOUBLE) AS temperature
  FROM split
  WHERE nf >= 3 AND regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL
    AND regexp_full_match(f3, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity')
    AND TRY_CAST(f3 AS DOUBLE) IS NOT NULL
)"""

VALID_MESSAGES_SQL = MESSAGES + """
SELECT partition, "offset", id, timestamp, temperature FROM valid"""

MESSAGE_COUNT_AVG_SQL = MESSAGES + """
SELECT id, count(id) AS cnt, avg(temperature) AS avgTemp FROM valid GROUP BY id"""

RUNNING_BEST_MESSAGE_SQL = MESSAGES + """
, b AS (SELECT partition, "offset", id,
               max({'t': temperature, 'no': -"offset", 'np': -partition}) OVER (
                 PARTITION BY id ORDER BY "offset", partition
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
        FROM valid)
SELECT b.partition, b."offset", b.id, CAST(-b.best.np AS INTEGER) AS best_partition,
       -b.best.no AS best_offset, v.timestamp, v.temperature
FROM b JOIN valid v ON v."offset" = -b.best.no AND v.partition = -b.best.np"""

MESSAGE_JUMPS_OF_TEN_SQL = MESSAGES + """
, p AS (SELECT partition, "offset", id,
               lag(temperature) OVER (PARTITION BY id ORDER BY "offset", partition) AS previous,
               temperature AS current FROM valid)
SELECT partition, "offset", id, previous, current FROM p
WHERE previous IS NOT NULL AND NOT isnan(abs(current - previous))
  AND abs(current - previous) >= 10.0"""

MESSAGE_LAST_TEMPERATURE_TABLE_SQL = MESSAGES + """
, u AS (SELECT id, arg_max(temperature, ("offset", partition)) AS new_temp FROM valid
        WHERE NOT isnan(temperature) AND abs(temperature) <> 'inf'::DOUBLE GROUP BY id)
SELECT coalesce(t.id, u.id) AS id, coalesce(u.new_temp, t.temp) AS temp
FROM sensor_temps t FULL OUTER JOIN u ON t.id = u.id"""

DISTINCT_MESSAGE_READINGS_SQL = MESSAGES + """
SELECT arg_min(partition, ("offset", partition)) AS partition, min("offset") AS "offset", id, timestamp, temperature,
       count(*) AS deliveries
FROM valid GROUP BY id, timestamp, temperature"""

SENSOR_STATUS_SQL = MESSAGES + """
, p AS (SELECT *, lag(temperature) OVER (PARTITION BY id ORDER BY "offset", partition) AS previous FROM valid)
SELECT id, count(*) AS messages, arg_max(timestamp, ("offset", partition)) AS last_timestamp,
       arg_max(temperature, ("offset", partition)) AS last_temperature, max(temperature) AS max_temperature,
       count(*) FILTER (WHERE previous IS NOT NULL AND NOT isnan(abs(temperature - previous))
                        AND abs(temperature - previous) >= 10.0) AS jump_alerts
FROM p GROUP BY id"""

SPIKES_SQL = MESSAGES + """
, h AS (SELECT *, list(temperature) OVER (PARTITION BY id ORDER BY "offset", partition ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS history FROM valid)
, b AS (SELECT *, list_sort(history)[CAST(ceil(len(history) / 2.0) AS BIGINT)] AS baseline FROM h)
SELECT partition, "offset", id, timestamp, temperature, baseline,
       coalesce(abs(temperature - baseline) >= 10.0 AND NOT isnan(abs(temperature - baseline)), false) AS is_spike FROM b"""

MEASUREMENT_GAPS_SQL = MESSAGES + """
, t AS (SELECT DISTINCT id, timestamp FROM valid)
, n AS (SELECT id, timestamp AS gap_start, lead(timestamp) OVER (PARTITION BY id ORDER BY timestamp) AS gap_end FROM t)
SELECT id, gap_start, gap_end FROM n WHERE CAST(gap_end AS HUGEINT) - gap_start >= 10"""
