"""Reference SQL (DuckDB dialect) for the poll-log reports, over ``fetch_attempts`` and ``payloads``."""

# One row per (run, place, lookup number); lookup_no 0 gathers tries that precede any attempt-1 try.
LOOKUPS_SQL = """
SELECT run_id, entity_id, lookup_no, min(started_at) AS started_at, count(*) AS tries,
       bool_or(coalesce(status = 200 AND error IS NULL, false)) AS succeeded,
       arg_max_null(status, (started_at, attempt_id)) AS last_status,
       arg_max_null(error, (started_at, attempt_id)) AS last_error
FROM (
  SELECT *, sum(CASE WHEN attempt = 1 THEN 1 ELSE 0 END) OVER (
           PARTITION BY run_id, entity_id ORDER BY started_at, attempt_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lookup_no
  FROM fetch_attempts
)
GROUP BY run_id, entity_id, lookup_no
"""

RUN_SUMMARY_SQL = f"""
WITH l AS ({LOOKUPS_SQL}),
r AS (
  SELECT run_id, min(started_at) AS started_at, count(*) FILTER (WHERE lookup_no > 0) AS lookups,
         count(*) FILTER (WHERE lookup_no > 0 AND succeeded) AS succeeded, sum(tries) AS tries
  FROM l GROUP BY run_id
),
w AS (SELECT run_id, count(DISTINCT record_id) AS written FROM payloads GROUP BY run_id)
SELECT r.run_id, started_at, lookups, succeeded, lookups - succeeded AS failed, tries, coalesce(written, 0) AS written
FROM r LEFT JOIN w ON r.run_id = w.run_id
"""

REDACT_PATTERN = "(appid=)[^&''\"\\s]*"

FAILED_LOOKUPS_SQL = f"""
SELECT run_id, entity_id, started_at, tries, last_status,
       regexp_replace(last_error, '{REDACT_PATTERN}', '\\1REDACTED', 'g') AS last_error
FROM ({LOOKUPS_SQL}) WHERE lookup_no > 0 AND NOT succeeded
"""

REDACT_ERROR_LOG_SQL = f"""
SELECT attempt_id, run_id, entity_id, status,
       regexp_replace(error, '{REDACT_PATTERN}', '\\1REDACTED', 'g') AS error_redacted
FROM fetch_attempts WHERE error IS NOT NULL
"""

ATTEMPTS_HISTOGRAM_SQL = f"""
SELECT tries::INTEGER AS tries, count(*) AS lookups, count(*) FILTER (WHERE succeeded) AS succeeded
FROM ({LOOKUPS_SQL}) WHERE lookup_no > 0 GROUP BY tries
"""

FAILURE_RATES_SQL = f"""
SELECT entity_id, count(*) FILTER (WHERE lookup_no > 0) AS lookups,
       count(*) FILTER (WHERE lookup_no > 0 AND NOT succeeded) AS failed,
       (count(*) FILTER (WHERE lookup_no > 0 AND NOT succeeded))::DOUBLE / count(*) FILTER (WHERE lookup_no > 0) AS failure_rate,
       sum(tries) AS tries
FROM ({LOOKUPS_SQL}) GROUP BY entity_id HAVING count(*) FILTER (WHERE lookup_no > 0) > 0
"""

ERRORS_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', started_at) AS DATE) AS day,
       CASE WHEN status IS NULL THEN 'none' ELSE CAST(status // 100 AS VARCHAR) || 'xx' END AS status_class,
       count(*) AS tries, count(*) FILTER (WHERE NOT coalesce(status = 200 AND error IS NULL, false)) AS failed_tries,
       count(DISTINCT entity_id) AS entities
FROM fetch_attempts GROUP BY 1, 2
"""

STREAM_RUN_SUMMARY_SQL = f"SELECT run_id, started_at, lookups, succeeded, failed, tries FROM ({RUN_SUMMARY_SQL})"
