"""DuckDB statements stating what the word jobs in :mod:`thermocline.plans.text`
return, over ``word_lines`` registered as a view."""

# Tokens: split at single spaces after dropping trailing spaces; an empty
# line gives one empty token, a line of only spaces none.
TOKENS = """
WITH a AS (
  SELECT line_id, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ' '), ' ') END AS arr
  FROM word_lines
), s AS (SELECT line_id, arr, generate_subscripts(arr, 1) AS i FROM a)
, tokens AS (SELECT line_id, CAST(i AS INTEGER) AS pos, arr[i] AS word FROM s)"""

TOKENS_SQL = TOKENS + """
SELECT line_id, pos, word FROM tokens"""

WORD_TOTALS_SQL = TOKENS + """
SELECT word, count(*) AS count FROM tokens GROUP BY word"""

RUNNING_WORD_COUNTS_SQL = TOKENS + """
SELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS n
FROM tokens"""

WORD_HISTOGRAM_SQL = f"""
SELECT count AS n, count(*) AS words FROM ({WORD_TOTALS_SQL}) GROUP BY count"""
