"""DuckDB statement stating the final per-sensor maps of ``state_ops``."""

FINAL_MAP_ENTRIES_SQL = r"""
WITH ops AS (
  SELECT DISTINCT op_seq, sensor, lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS kind,
         entry_key, entry_value
  FROM state_ops
), clears AS (
  SELECT sensor, max(op_seq) AS last_clear FROM ops WHERE kind = 'clear' GROUP BY sensor
), writes AS (
  SELECT sensor, entry_key, arg_max({'k': kind, 'v': entry_value}, op_seq) AS last,
         max(op_seq) AS last_seq
  FROM ops WHERE kind IN ('put', 'remove') AND entry_key IS NOT NULL
  GROUP BY sensor, entry_key
)
SELECT w.sensor, w.entry_key, w.last.v AS entry_value
FROM writes w LEFT JOIN clears c ON w.sensor = c.sensor
WHERE w.last.k = 'put' AND (c.last_clear IS NULL OR w.last_seq > c.last_clear)"""
