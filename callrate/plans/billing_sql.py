"""The billing rules restated in plain SQL (DuckDB dialect), over the input tables as views.

These are independent statements of what the jobs compute, written without
any of the Spark code paths, and the tests compare the jobs with them. Each
constant is a complete query over views named ``call_logs``, ``call_lines``,
``log_feed`` and ``tariffs``.
"""

from __future__ import annotations

# Lines of every raw log of view {logs}: trailing line feeds dropped, split at the rest.
_LINES_OF = """
log_arrays AS (
  SELECT log_id, log_text,
         CASE WHEN log_text IS NULL THEN NULL
              WHEN rtrim(log_text, chr(10)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(log_text, chr(10)), chr(10)) END AS arr
  FROM {logs}
),
lines AS (
  SELECT log_id, CAST(generate_subscripts(arr, 1) AS BIGINT) AS line_no, unnest(arr) AS line
  FROM log_arrays WHERE arr IS NOT NULL
),
line_errors AS (
  SELECT log_id, line_no, line,
         CASE WHEN length(line) < 20 THEN 'SHORT_LINE'
              WHEN NOT regexp_matches(line, '^[0-9+-][0-9].[0-9+-][0-9].[0-9+-][0-9]', 's') THEN 'BAD_DURATION'
         END AS error_code
  FROM lines
)"""

_LINES = _LINES_OF.format(logs="call_logs")

# Typed and priced calls of every well-formed line, standard tariff.
_CALLS = """
calls AS (
  SELECT log_id, line_no, substring(line, 10, 11) AS phone,
         TRY_CAST(substring(line, 1, 2) AS INTEGER) AS hh,
         TRY_CAST(substring(line, 4, 2) AS INTEGER) AS mm,
         TRY_CAST(substring(line, 7, 2) AS INTEGER) AS ss
  FROM line_errors WHERE error_code IS NULL
),
rated AS (
  SELECT *, CASE WHEN mm < 5 THEN 'per_second' ELSE 'per_minute' END AS tier,
         CAST(CASE WHEN mm < 5 THEN (hh * 360 + mm * 60 + ss) * 3
                   WHEN ss > 0 THEN (hh * 60 + mm + 1) * 150
                   ELSE (hh * 60 + mm) * 150 END AS BIGINT) AS cents
  FROM calls
)"""

# First reason per refused raw log.
_REJECTS = """
sizes AS (
  SELECT log_id, log_text, CAST(len(arr) AS BIGINT) AS n_lines FROM log_arrays
),
firsts AS (
  SELECT log_id,
         min(line_no) FILTER (WHERE error_code = 'SHORT_LINE') AS first_short,
         min(line_no) FILTER (WHERE error_code = 'BAD_DURATION') AS first_bad
  FROM line_errors GROUP BY log_id
),
verdicts AS (
  SELECT s.log_id, s.n_lines,
         CASE WHEN s.log_text IS NULL THEN 'NULL_LOG'
              WHEN s.log_text = '' OR s.n_lines > 100 THEN 'LOG_SIZE'
              WHEN s.n_lines = 0 THEN 'NO_CALLS'
              WHEN f.first_short IS NOT NULL THEN 'SHORT_LINE'
              WHEN f.first_bad IS NOT NULL THEN 'BAD_DURATION' END AS error_code,
         f.first_short, f.first_bad
  FROM sizes s LEFT JOIN firsts f USING (log_id)
),
rejects AS (
  SELECT log_id, error_code,
         CAST(CASE error_code WHEN 'SHORT_LINE' THEN first_short WHEN 'BAD_DURATION' THEN first_bad END AS BIGINT)
           AS line_no,
         CASE error_code WHEN 'NULL_LOG' THEN 'Log is null'
                         WHEN 'LOG_SIZE' THEN 'Log size out of range'
                         WHEN 'NO_CALLS' THEN 'Log has no calls'
                         WHEN 'SHORT_LINE' THEN 'Line ' || first_short || ' is too short'
                         WHEN 'BAD_DURATION' THEN 'Line ' || first_bad || ' has a bad duration' END AS detail
  FROM verdicts WHERE error_code IS NOT NULL
),
accepted_rated AS (
  SELECT r.* FROM rated r WHERE r.log_id NOT IN (SELECT log_id FROM rejects)
)"""

# Totals per accepted log and number, the waiver and the bills.
_BILLS = """
totals AS (
  SELECT log_id, phone, CAST(count(*) AS BIGINT) AS n_calls, CAST(sum(cents) AS BIGINT) AS cents
  FROM accepted_rated GROUP BY log_id, phone
),
statement AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY log_id ORDER BY phone) AS BIGINT) AS phone_rank
  FROM totals
),
bills AS (
  SELECT log_id, CAST(sum(CASE WHEN phone_rank = 1 THEN 0 ELSE cents END) AS BIGINT) AS bill_cents
  FROM statement GROUP BY log_id
)"""

_WITH = "WITH" + _LINES + "," + _CALLS + "," + _REJECTS + "," + _BILLS

SPLIT_CALL_LOGS_SQL = "WITH" + _LINES + "\nSELECT log_id, line_no, line FROM lines"

COUNT_LOG_RECORDS_SQL = "WITH" + _LINES + "\nSELECT log_id, CAST(len(arr) AS BIGINT) AS n_lines FROM log_arrays"

FILTER_LOG_SIZE_SQL = (
    "WITH" + _LINES + "\nSELECT log_id, log_text FROM log_arrays "
    "WHERE log_text IS NOT NULL AND log_text <> '' AND len(arr) <= 100"
)

FIND_MALFORMED_RECORDS_SQL = (
    "WITH" + _LINES + "\nSELECT log_id, line_no, error_code FROM line_errors WHERE error_code IS NOT NULL"
)

PARSE_CALL_RECORDS_SQL = "WITH" + _LINES + "," + _CALLS + "\nSELECT * FROM calls"

RATE_CALLS_SQL = "WITH" + _LINES + "," + _CALLS + "\nSELECT * FROM rated"

REJECT_REPORT_SQL = _WITH + "\nSELECT * FROM rejects"

BILL_CALL_LOGS_SQL = _WITH + "\nSELECT * FROM bills"

ITEMISED_STATEMENTS_SQL = (
    _WITH + "\nSELECT log_id, phone, n_calls, cents, phone_rank, phone_rank = 1 AS waived, "
    "CASE WHEN phone_rank = 1 THEN CAST(0 AS BIGINT) ELSE cents END AS billed_cents FROM statement"
)

RATED_CALL_DETAILS_SQL = (
    _WITH + """,
waivers AS (SELECT log_id, min(phone) AS waived_phone FROM accepted_rated GROUP BY log_id)
SELECT r.log_id, r.line_no, r.phone, r.hh, r.mm, r.ss, r.tier, r.cents, r.phone = w.waived_phone AS waived,
       CASE WHEN r.phone = w.waived_phone THEN CAST(0 AS BIGINT) ELSE r.cents END AS billed_cents
FROM accepted_rated r JOIN waivers w USING (log_id)"""
)

BILL_RECONCILIATION_SQL = (
    _WITH + """
SELECT log_id, CAST(sum(n_calls) AS BIGINT) AS n_calls, CAST(count(*) AS BIGINT) AS n_numbers,
       CAST(sum(cents) AS BIGINT) AS rated_cents,
       min(phone) AS waived_phone,
       CAST(sum(cents) FILTER (WHERE phone_rank = 1) AS BIGINT) AS waived_cents,
       CAST(coalesce(sum(cents) FILTER (WHERE phone_rank > 1), 0) AS BIGINT) AS bill_cents
FROM statement GROUP BY log_id"""
)

LOG_OUTCOMES_SQL = (
    _WITH + """
SELECT s.log_id, CASE WHEN r.log_id IS NULL THEN 'billed' ELSE 'refused' END AS status,
       b.bill_cents, r.error_code, r.line_no, r.detail, s.n_lines
FROM sizes s LEFT JOIN rejects r USING (log_id) LEFT JOIN bills b USING (log_id)"""
)

REJECT_SUMMARY_SQL = (
    _WITH + """
SELECT error_code, CAST(count(*) AS BIGINT) AS n_logs,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM call_logs) AS share
FROM rejects GROUP BY error_code"""
)

_DETAILS = (
    _WITH + """,
waivers AS (SELECT log_id, min(phone) AS waived_phone FROM accepted_rated GROUP BY log_id),
details AS (
  SELECT r.*, r.phone = w.waived_phone AS waived,
         CASE WHEN r.phone = w.waived_phone THEN 0 ELSE r.cents END AS billed_cents
  FROM accepted_rated r JOIN waivers w USING (log_id)
)"""
)

REVENUE_BY_TIER_SQL = (
    _DETAILS + """
SELECT tier, CAST(count(*) AS BIGINT) AS n_calls, CAST(sum(cents) AS BIGINT) AS rated_cents,
       CAST(sum(billed_cents) AS BIGINT) AS billed_cents
FROM details GROUP BY tier"""
)

_USAGE = (
    _DETAILS + """,
usage AS (
  SELECT phone, CAST(count(DISTINCT log_id) AS BIGINT) AS n_logs, CAST(count(*) AS BIGINT) AS n_calls,
         CAST(sum(cents) AS BIGINT) AS rated_cents, CAST(sum(billed_cents) AS BIGINT) AS billed_cents,
         CAST(count(DISTINCT CASE WHEN waived THEN log_id END) AS BIGINT) AS n_logs_waived
  FROM details GROUP BY phone
)"""
)

NUMBER_USAGE_SQL = _USAGE + "\nSELECT * FROM usage"

TOP_BILLED_NUMBERS_SQL = (
    _USAGE + """
SELECT CAST(row_number() OVER (ORDER BY billed_cents DESC, phone) AS BIGINT) AS rank, phone, billed_cents, n_calls
FROM usage ORDER BY billed_cents DESC, phone LIMIT 100"""
)

LARGEST_BILLS_SQL = (
    _WITH + """
SELECT CAST(row_number() OVER (ORDER BY bill_cents DESC, log_id) AS BIGINT) AS rank, log_id, bill_cents
FROM bills ORDER BY bill_cents DESC, log_id LIMIT 100"""
)

LOG_SIZE_HISTOGRAM_SQL = (
    "WITH" + _LINES + """
SELECT CAST(len(arr) AS BIGINT) AS n_lines, CAST(count(*) AS BIGINT) AS n_logs, len(arr) > 100 AS over_cap
FROM log_arrays GROUP BY len(arr)"""
)

FIND_OUT_OF_RANGE_CALLS_SQL = (
    "WITH" + _LINES + "," + _CALLS + """,
flagged AS (
  SELECT log_id, line_no, phone, hh, mm, ss, cents,
         hh < 0 OR mm NOT BETWEEN 0 AND 59 OR ss NOT BETWEEN 0 AND 59 AS field_out_of_range,
         NOT regexp_full_match(phone, '[0-9]{3}-[0-9]{3}-[0-9]{3}') AS odd_number
  FROM rated
)
SELECT * FROM flagged WHERE field_out_of_range OR odd_number"""
)

QUARANTINE_CALL_LOGS_SQL = _WITH + "\nSELECT log_id, log_text FROM call_logs WHERE log_id NOT IN (SELECT log_id FROM rejects)"

_TARIFFED = (
    _WITH + """,
repriced AS (
  SELECT t.tariff_id, r.log_id, r.line_no, r.phone,
         CASE WHEN r.mm < t.threshold_minutes THEN 'per_second' ELSE 'per_minute' END AS tier,
         CAST(CASE WHEN r.mm < t.threshold_minutes
                   THEN (CAST(r.hh AS BIGINT) * t.per_second_hour_factor + r.mm * 60 + r.ss) * t.cents_per_second
                   WHEN r.ss > 0 THEN (CAST(r.hh AS BIGINT) * 60 + r.mm + 1) * t.cents_per_minute
                   ELSE (CAST(r.hh AS BIGINT) * 60 + r.mm) * t.cents_per_minute END AS BIGINT) AS cents
  FROM accepted_rated r CROSS JOIN tariffs t
),
tariff_totals AS (
  SELECT tariff_id, log_id, phone, sum(cents) AS cents,
         row_number() OVER (PARTITION BY tariff_id, log_id ORDER BY phone) AS rk
  FROM repriced GROUP BY tariff_id, log_id, phone
),
tariff_bills AS (
  SELECT tariff_id, log_id, CAST(sum(CASE WHEN rk = 1 THEN 0 ELSE cents END) AS BIGINT) AS bill_cents,
         CAST(sum(cents) AS BIGINT) AS rated_cents
  FROM tariff_totals GROUP BY tariff_id, log_id
)"""
)

RATE_CALLS_UNDER_TARIFFS_SQL = _TARIFFED + "\nSELECT * FROM repriced"

BILLS_UNDER_TARIFFS_SQL = _TARIFFED + "\nSELECT tariff_id, log_id, bill_cents FROM tariff_bills"

TARIFF_REVENUE_COMPARISON_SQL = (
    _TARIFFED + """,
standard AS (SELECT CAST(sum(bill_cents) AS BIGINT) AS total FROM bills)
SELECT t.tariff_id, t.tariff_code, CAST(count(b.log_id) AS BIGINT) AS n_logs,
       CAST(coalesce(sum(b.rated_cents), 0) AS BIGINT) AS rated_cents,
       CAST(coalesce(sum(b.bill_cents), 0) AS BIGINT) AS billed_cents,
       CAST(coalesce(sum(b.bill_cents), 0) - (SELECT total FROM standard) AS BIGINT) AS diff_cents,
       CASE WHEN (SELECT total FROM standard) <> 0
            THEN (coalesce(sum(b.bill_cents), 0) - (SELECT total FROM standard)) / (SELECT total FROM standard)
       END AS change_ratio
FROM tariffs t LEFT JOIN tariff_bills b USING (tariff_id) GROUP BY t.tariff_id, t.tariff_code"""
)

# ---------------------------------------------------------------- line-fed logs

_LINE_FEED = """WITH
dedup AS (SELECT DISTINCT log_id, line_no, line FROM call_lines),
errs AS (
  SELECT log_id, line_no, line,
         CASE WHEN length(line) < 20 THEN 'SHORT_LINE'
              WHEN NOT regexp_matches(line, '^[0-9+-][0-9].[0-9+-][0-9].[0-9+-][0-9]', 's') THEN 'BAD_DURATION'
         END AS error_code
  FROM dedup
),
lrated AS (
  SELECT log_id, line_no, substring(line, 10, 11) AS phone,
         TRY_CAST(substring(line, 1, 2) AS INTEGER) AS hh,
         TRY_CAST(substring(line, 4, 2) AS INTEGER) AS mm,
         TRY_CAST(substring(line, 7, 2) AS INTEGER) AS ss
  FROM errs WHERE error_code IS NULL
),
lcalls AS (
  SELECT *, CAST(CASE WHEN mm < 5 THEN (hh * 360 + mm * 60 + ss) * 3
                      WHEN ss > 0 THEN (hh * 60 + mm + 1) * 150
                      ELSE (hh * 60 + mm) * 150 END AS BIGINT) AS cents
  FROM lrated
),
lfirst AS (
  SELECT log_id,
         min(line_no) FILTER (WHERE error_code = 'SHORT_LINE') AS first_short,
         min(line_no) FILTER (WHERE error_code = 'BAD_DURATION') AS first_bad,
         count(*) FILTER (WHERE error_code IS NOT NULL) AS n_bad
  FROM errs GROUP BY log_id
),
lrejects AS (
  SELECT log_id, CASE WHEN first_short IS NOT NULL THEN 'SHORT_LINE' ELSE 'BAD_DURATION' END AS error_code,
         CAST(coalesce(first_short, first_bad) AS BIGINT) AS line_no,
         CASE WHEN first_short IS NOT NULL THEN 'Line ' || first_short || ' is too short'
              ELSE 'Line ' || first_bad || ' has a bad duration' END AS detail
  FROM lfirst WHERE n_bad > 0
),
ltotals AS (
  SELECT log_id, phone, CAST(count(*) AS BIGINT) AS n_calls, CAST(sum(cents) AS BIGINT) AS cents,
         CAST(row_number() OVER (PARTITION BY log_id ORDER BY phone) AS BIGINT) AS phone_rank
  FROM lcalls WHERE log_id NOT IN (SELECT log_id FROM lrejects) GROUP BY log_id, phone
),
lbills AS (
  SELECT log_id, CAST(sum(n_calls) AS BIGINT) AS n_calls,
         CAST(sum(CASE WHEN phone_rank = 1 THEN 0 ELSE cents END) AS BIGINT) AS bill_cents
  FROM ltotals GROUP BY log_id
)"""

DEDUPE_CALL_LINES_SQL = _LINE_FEED + "\nSELECT * FROM dedup"

FIND_MALFORMED_LINES_SQL = _LINE_FEED + "\nSELECT log_id, line_no, error_code FROM errs WHERE error_code IS NOT NULL"

REJECT_REPORT_LINES_SQL = _LINE_FEED + "\nSELECT * FROM lrejects"

BILL_CALL_LINES_SQL = _LINE_FEED + "\nSELECT * FROM lbills"

STATEMENT_CALL_LINES_SQL = (
    _LINE_FEED + "\nSELECT log_id, phone, n_calls, cents, phone_rank, phone_rank = 1 AS waived, "
    "CASE WHEN phone_rank = 1 THEN CAST(0 AS BIGINT) ELSE cents END AS billed_cents FROM ltotals"
)

DISTINCT_NUMBERS_PER_LOG_SQL = (
    _LINE_FEED + """
SELECT e.log_id, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE e.error_code IS NOT NULL) AS BIGINT) AS n_malformed,
       CAST(count(DISTINCT CASE WHEN e.error_code IS NULL THEN substring(e.line, 10, 11) END) AS BIGINT) AS n_numbers
FROM errs e GROUP BY e.log_id"""
)

STREAM_TOTALS_BY_NUMBER_LINES_SQL = (
    _LINE_FEED + """
SELECT log_id, phone, CAST(count(*) AS BIGINT) AS n_calls, CAST(sum(cents) AS BIGINT) AS cents
FROM lcalls GROUP BY log_id, phone"""
)

# ---------------------------------------------------------------- delivery feed

_FEED = """WITH
feed AS (SELECT DISTINCT delivery_id, log_id, sent_at, received_at, log_text FROM log_feed),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY sent_at DESC, delivery_id DESC) AS rk,
         count(*) OVER (PARTITION BY log_id) AS n_versions
  FROM feed
)"""

DEDUPE_LOG_FEED_SQL = _FEED + "\nSELECT * FROM feed"

LATEST_FEED_VERSIONS_SQL = (
    _FEED + "\nSELECT log_id, delivery_id, sent_at, received_at, log_text, CAST(n_versions AS BIGINT) AS n_versions "
    "FROM ranked WHERE rk = 1"
)

STALE_FEED_DELIVERIES_SQL = (
    _FEED + """,
pairs AS (
  SELECT d.delivery_id, d.log_id, d.sent_at, d.received_at, e.delivery_id AS newer_id,
         row_number() OVER (PARTITION BY d.delivery_id ORDER BY e.sent_at DESC, e.delivery_id DESC) AS rk
  FROM feed d JOIN feed e ON d.log_id = e.log_id
   AND (e.sent_at > d.sent_at OR (e.sent_at = d.sent_at AND e.delivery_id > d.delivery_id))
   AND e.received_at < d.received_at
)
SELECT delivery_id, log_id, sent_at, received_at, newer_id AS newer_delivery_id,
       CAST(floor((epoch_us(received_at) - epoch_us(sent_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM pairs WHERE rk = 1"""
)


# ---------------------------------------------------------------- feed merged into raw logs

_MERGED = (
    _FEED
    + """,
current AS (SELECT log_id, log_text, delivery_id, sent_at FROM ranked WHERE rk = 1),
merged AS (
  SELECT log_id, log_text, CAST(NULL AS BIGINT) AS version_delivery_id FROM call_logs
  WHERE log_id NOT IN (SELECT log_id FROM current)
  UNION ALL
  SELECT log_id, log_text, delivery_id FROM current
),"""
    + _LINES_OF.format(logs="merged")
    + ","
    + _CALLS
    + ","
    + _REJECTS
    + ","
    + _BILLS
)

UPSERT_BILLS_FROM_FEED_SQL = (
    _MERGED + "\nSELECT b.log_id, b.bill_cents, m.version_delivery_id FROM bills b JOIN merged m USING (log_id)"
)

_FEED_ONLY = (
    _FEED
    + """,
current AS (SELECT log_id, log_text, delivery_id, sent_at FROM ranked WHERE rk = 1),"""
    + _LINES_OF.format(logs="current")
    + ","
    + _CALLS
    + ","
    + _REJECTS
    + ","
    + _BILLS
)

STREAM_BILL_LOG_FEED_SQL = (
    _FEED_ONLY
    + "\nSELECT b.log_id, c.delivery_id, c.sent_at, b.bill_cents FROM bills b JOIN current c USING (log_id)"
)

BILL_ALL_ACCOUNTS_SQL = (
    _MERGED
    + ","
    + _LINE_FEED[len("WITH"):]
    + """
SELECT b.log_id, CASE WHEN m.version_delivery_id IS NULL THEN 'logs' ELSE 'feed' END AS source, b.bill_cents
FROM bills b JOIN merged m USING (log_id)
UNION ALL
SELECT log_id, 'lines' AS source, bill_cents FROM lbills"""
)


# ---------------------------------------------------------------- added reports

REJECT_SUMMARY_LINES_SQL = (
    _LINE_FEED
    + """
SELECT error_code, CAST(count(*) AS BIGINT) AS n_logs,
       CAST(count(*) AS DOUBLE) / (SELECT count(DISTINCT log_id) FROM call_lines) AS share
FROM lrejects GROUP BY error_code"""
)

NUMBER_USAGE_LINES_SQL = (
    _LINE_FEED
    + """
SELECT phone, CAST(count(*) AS BIGINT) AS n_logs, CAST(sum(n_calls) AS BIGINT) AS n_calls,
       CAST(sum(cents) AS BIGINT) AS rated_cents,
       CAST(sum(CASE WHEN phone_rank = 1 THEN 0 ELSE cents END) AS BIGINT) AS billed_cents,
       CAST(count(*) FILTER (WHERE phone_rank = 1) AS BIGINT) AS n_logs_waived
FROM ltotals GROUP BY phone"""
)

BILLS_UNDER_TARIFFS_LINES_SQL = (
    _LINE_FEED
    + """,
repriced AS (
  SELECT t.tariff_id, c.log_id, c.phone,
         CAST(CASE WHEN c.mm < t.threshold_minutes
                   THEN (CAST(c.hh AS BIGINT) * t.per_second_hour_factor + c.mm * 60 + c.ss) * t.cents_per_second
                   WHEN c.ss > 0 THEN (CAST(c.hh AS BIGINT) * 60 + c.mm + 1) * t.cents_per_minute
                   ELSE (CAST(c.hh AS BIGINT) * 60 + c.mm) * t.cents_per_minute END AS BIGINT) AS cents
  FROM lcalls c CROSS JOIN tariffs t WHERE c.log_id NOT IN (SELECT log_id FROM lrejects)
),
per_number AS (
  SELECT tariff_id, log_id, phone, sum(cents) AS cents,
         row_number() OVER (PARTITION BY tariff_id, log_id ORDER BY phone) AS rk
  FROM repriced GROUP BY tariff_id, log_id, phone
)
SELECT tariff_id, log_id, CAST(sum(CASE WHEN rk = 1 THEN 0 ELSE cents END) AS BIGINT) AS bill_cents
FROM per_number GROUP BY tariff_id, log_id"""
)

# The exact columns of the delivery delay report (percentiles are checked by rank).
FEED_DELIVERY_DELAYS_EXACT_SQL = (
    _FEED
    + """
SELECT CAST(sent_at AS DATE) AS sent_date, CAST(count(*) AS BIGINT) AS n_deliveries,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(sent_at) >= 3600000000) AS BIGINT) AS n_late,
       CAST(max(floor((epoch_us(received_at) - epoch_us(sent_at)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM feed GROUP BY CAST(sent_at AS DATE)"""
)

TARIFF_REVENUE_COMPARISON_LINES_SQL = (
    _LINE_FEED
    + """,
repriced AS (
  SELECT t.tariff_id, c.log_id, c.phone,
         CAST(CASE WHEN c.mm < t.threshold_minutes
                   THEN (CAST(c.hh AS BIGINT) * t.per_second_hour_factor + c.mm * 60 + c.ss) * t.cents_per_second
                   WHEN c.ss > 0 THEN (CAST(c.hh AS BIGINT) * 60 + c.mm + 1) * t.cents_per_minute
                   ELSE (CAST(c.hh AS BIGINT) * 60 + c.mm) * t.cents_per_minute END AS BIGINT) AS cents
  FROM lcalls c CROSS JOIN tariffs t WHERE c.log_id NOT IN (SELECT log_id FROM lrejects)
),
per_number AS (
  SELECT tariff_id, log_id, phone, sum(cents) AS cents,
         row_number() OVER (PARTITION BY tariff_id, log_id ORDER BY phone) AS rk
  FROM repriced GROUP BY tariff_id, log_id, phone
),
per_log AS (
  SELECT tariff_id, log_id, sum(cents) AS rated, sum(CASE WHEN rk = 1 THEN 0 ELSE cents END) AS billed
  FROM per_number GROUP BY tariff_id, log_id
),
standard AS (SELECT CAST(coalesce(sum(bill_cents), 0) AS BIGINT) AS total FROM lbills)
SELECT t.tariff_id, t.tariff_code, CAST(count(p.log_id) AS BIGINT) AS n_logs,
       CAST(coalesce(sum(p.rated), 0) AS BIGINT) AS rated_cents,
       CAST(coalesce(sum(p.billed), 0) AS BIGINT) AS billed_cents,
       CAST(coalesce(sum(p.billed), 0) - (SELECT total FROM standard) AS BIGINT) AS diff_cents,
       CASE WHEN (SELECT total FROM standard) <> 0
            THEN (coalesce(sum(p.billed), 0) - (SELECT total FROM standard)) / (SELECT total FROM standard)
       END AS change_ratio
FROM tariffs t LEFT JOIN per_log p USING (tariff_id) GROUP BY t.tariff_id, t.tariff_code"""
)

FEED_RESEND_REPORT_SQL = (
    _FEED
    + """,
versions AS (
  SELECT log_id, log_text, row_number() OVER w AS n, lag(log_text) OVER w AS before
  FROM feed WINDOW w AS (PARTITION BY log_id ORDER BY sent_at, delivery_id)
)
SELECT log_id, CAST(count(*) AS BIGINT) AS n_versions,
       CAST(count(*) FILTER (WHERE n > 1 AND log_text IS NOT DISTINCT FROM before) AS BIGINT) AS n_resends,
       CAST(count(*) FILTER (WHERE n > 1 AND log_text IS DISTINCT FROM before) AS BIGINT) AS n_corrections
FROM versions GROUP BY log_id"""
)

NUMBER_USAGE_ALL_SOURCES_SQL = (
    _MERGED
    + ","
    + _LINE_FEED[len("WITH"):]
    + """,
numbers AS (
  SELECT phone, n_calls, cents, phone_rank FROM statement
  UNION ALL
  SELECT phone, n_calls, cents, phone_rank FROM ltotals
)
SELECT phone, CAST(count(*) AS BIGINT) AS n_logs, CAST(sum(n_calls) AS BIGINT) AS n_calls,
       CAST(sum(cents) AS BIGINT) AS rated_cents,
       CAST(sum(CASE WHEN phone_rank = 1 THEN 0 ELSE cents END) AS BIGINT) AS billed_cents
FROM numbers GROUP BY phone"""
)


# ---------------------------------------------------------------- versions of a log

# Every text that a log ever had, billed under a number of its own: deliveries by their id, raw texts by -log_id.
_HISTORY = (
    _FEED
    + """,
texts AS (
  SELECT delivery_id AS log_id, log_text FROM feed
  UNION ALL
  SELECT -log_id, log_text FROM call_logs
),"""
    + _LINES_OF.format(logs="texts")
    + ","
    + _CALLS
    + ","
    + _REJECTS
    + ","
    + _BILLS
)

BILL_ADJUSTMENT_LEDGER_SQL = (
    _HISTORY
    + """,
held AS (
  SELECT d.delivery_id, e.delivery_id AS version,
         row_number() OVER (PARTITION BY d.delivery_id ORDER BY e.sent_at DESC, e.delivery_id DESC) AS rk
  FROM feed d LEFT JOIN feed e ON e.log_id = d.log_id AND (e.received_at < d.received_at
    OR (e.received_at = d.received_at AND e.delivery_id < d.delivery_id))
),
steps AS (
  SELECT d.delivery_id, d.log_id, d.received_at, coalesce(h.version, -d.log_id) AS old_text,
         e.sent_at IS NULL OR (d.sent_at, d.delivery_id) > (e.sent_at, e.delivery_id) AS newer
  FROM feed d JOIN held h ON h.delivery_id = d.delivery_id AND h.rk = 1
  LEFT JOIN feed e ON e.delivery_id = h.version
)
SELECT s.delivery_id, s.log_id, s.received_at, o.bill_cents AS old_bill_cents, n.bill_cents AS new_bill_cents,
       coalesce(n.bill_cents, 0) - coalesce(o.bill_cents, 0) AS adjustment_cents
FROM steps s LEFT JOIN bills o ON o.log_id = s.old_text LEFT JOIN bills n ON n.log_id = s.delivery_id
WHERE s.newer AND o.bill_cents IS DISTINCT FROM n.bill_cents"""
)

CALL_CHANGES_BY_VERSION_SQL = (
    _HISTORY
    + """,
versions AS (
  SELECT log_id, delivery_id, delivery_id AS text_id, sent_at FROM feed
  UNION ALL
  SELECT log_id, NULL, -log_id, NULL FROM call_logs
),
pairs AS (
  SELECT log_id, delivery_id, text_id,
         lag(text_id) OVER (PARTITION BY log_id ORDER BY sent_at NULLS FIRST, delivery_id) AS old_text
  FROM versions
),
counts AS (SELECT log_id AS text_id, line, count(*) AS n FROM lines GROUP BY ALL),
changed AS (
  SELECT p.delivery_id, p.log_id, c.line, c.n FROM pairs p JOIN counts c USING (text_id) WHERE old_text IS NOT NULL
  UNION ALL
  SELECT p.delivery_id, p.log_id, c.line, -c.n FROM pairs p JOIN counts c ON c.text_id = p.old_text
)
SELECT delivery_id, log_id, line, CASE WHEN sum(n) > 0 THEN 'added' ELSE 'removed' END AS change,
       CAST(abs(sum(n)) AS BIGINT) AS n_lines
FROM changed GROUP BY delivery_id, log_id, line HAVING sum(n) <> 0"""
)


# ---------------------------------------------------------------- all accounts

# Current texts and line-fed logs together: every call, every log's outcome, and the numbers of billed logs.
_ACCOUNTS = (
    _MERGED
    + ","
    + _LINE_FEED[len("WITH"):]
    + """,
outcomes AS (
  SELECT m.log_id, CASE WHEN m.version_delivery_id IS NULL THEN 'logs' ELSE 'feed' END AS source,
         b.bill_cents, r.error_code
  FROM merged m LEFT JOIN bills b USING (log_id) LEFT JOIN rejects r USING (log_id)
  UNION ALL
  SELECT f.log_id, 'lines', b.bill_cents, r.error_code
  FROM lfirst f LEFT JOIN lbills b USING (log_id) LEFT JOIN lrejects r USING (log_id)
),
all_calls AS (
  SELECT log_id, phone, tier, hh, mm, ss, cents FROM rated
  UNION ALL
  SELECT log_id, phone, CASE WHEN mm < 5 THEN 'per_second' ELSE 'per_minute' END, hh, mm, ss, cents FROM lcalls
),
smallest AS (SELECT log_id, min(phone) AS phone FROM all_calls GROUP BY log_id)"""
)

EXACT_BILL_PERCENTILES_SQL = (
    _ACCOUNTS
    + """,
placed AS (
  SELECT bill_cents, row_number() OVER (ORDER BY bill_cents) AS place, count(*) OVER () AS n
  FROM outcomes WHERE bill_cents IS NOT NULL
)
SELECT CAST(percent AS DOUBLE) / 100 AS p, min(bill_cents) AS bill_cents
FROM placed, (VALUES (50), (90), (99)) AS wanted (percent) WHERE place * 100 >= percent * n GROUP BY percent"""
)

ACCOUNT_REVENUE_RANK_SQL = (
    _ACCOUNTS
    + """
SELECT log_id, row_number() OVER w AS rank, bill_cents, CAST(sum(bill_cents) OVER w AS BIGINT) AS cumulative_cents,
       CAST(sum(bill_cents) OVER w AS DOUBLE) / nullif(sum(bill_cents) OVER (), 0) AS cumulative_share
FROM outcomes WHERE bill_cents IS NOT NULL
WINDOW w AS (ORDER BY bill_cents DESC, log_id ROWS UNBOUNDED PRECEDING)"""
)

REVENUE_CUBE_SQL = (
    _ACCOUNTS
    + """
SELECT o.source, c.tier, o.error_code, grouping(o.error_code) = 1 AS error_total, count(*) AS n_calls,
       CAST(sum(c.cents) AS BIGINT) AS rated_cents,
       CAST(sum(CASE WHEN o.error_code IS NULL AND c.phone <> s.phone THEN c.cents ELSE 0 END) AS BIGINT) AS billed_cents
FROM all_calls c JOIN outcomes o USING (log_id) JOIN smallest s USING (log_id)
GROUP BY CUBE (o.source, c.tier, o.error_code)"""
)

BEST_TARIFF_PER_ACCOUNT_SQL = (
    _ACCOUNTS
    + """,
priced AS (
  SELECT t.tariff_id, c.log_id,
         sum(CASE WHEN c.phone = s.phone THEN 0
                  WHEN c.mm < t.threshold_minutes
                  THEN (CAST(c.hh AS BIGINT) * t.per_second_hour_factor + c.mm * 60 + c.ss) * t.cents_per_second
                  WHEN c.ss > 0 THEN (CAST(c.hh AS BIGINT) * 60 + c.mm + 1) * t.cents_per_minute
                  ELSE (CAST(c.hh AS BIGINT) * 60 + c.mm) * t.cents_per_minute END) AS bill
  FROM all_calls c JOIN smallest s USING (log_id) CROSS JOIN tariffs t GROUP BY ALL
),
cheapest AS (SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY bill, tariff_id) AS place FROM priced)
SELECT log_id, c.tariff_id, CAST(c.bill AS BIGINT) AS best_bill_cents, o.bill_cents AS standard_bill_cents,
       CAST(o.bill_cents - c.bill AS BIGINT) AS saving_cents
FROM outcomes o JOIN cheapest c USING (log_id) WHERE c.place = 1 AND o.error_code IS NULL"""
)

REVENUE_HELD_BY_REJECTS_SQL = (
    _ACCOUNTS
    + """,
bad AS (
  SELECT log_id, count(*) AS n FROM
    (SELECT log_id, error_code FROM line_errors UNION ALL SELECT log_id, error_code FROM errs)
  WHERE error_code IS NOT NULL GROUP BY log_id
),
held AS (
  SELECT c.log_id, count(*) AS n_calls, sum(CASE WHEN c.phone = s.phone THEN 0 ELSE c.cents END) AS cents
  FROM all_calls c JOIN smallest s USING (log_id) GROUP BY c.log_id
)
SELECT o.log_id, o.source, o.error_code, coalesce(b.n, 0) AS n_malformed, coalesce(h.n_calls, 0) AS n_calls,
       CAST(coalesce(h.cents, 0) AS BIGINT) AS held_cents
FROM outcomes o LEFT JOIN bad b USING (log_id) LEFT JOIN held h USING (log_id) WHERE o.error_code IS NOT NULL"""
)

FEED_OUTAGES_SQL = (
    _FEED
    + """,
arrivals AS (
  SELECT received_at AS started_at, lead(received_at) OVER (ORDER BY received_at) AS ended_at
  FROM (SELECT DISTINCT received_at FROM feed)
)
SELECT started_at, ended_at, (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS gap_seconds,
       (SELECT count(*) FROM feed f WHERE f.sent_at >= started_at AND f.sent_at < ended_at AND f.received_at >= ended_at) AS n_held
FROM arrivals WHERE epoch_us(ended_at) - epoch_us(started_at) >= 3600000000"""
)

# What the rolling report estimates, counted exactly.
ROLLING_ACTIVE_LOGS_EXACT_SQL = """
WITH received AS (SELECT DISTINCT log_id, CAST(timezone('UTC', received_at) AS DATE) AS day FROM log_feed),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM received)
SELECT d.day, count(DISTINCT r.log_id) FILTER (WHERE r.day > d.day - 7) AS active_7d, count(DISTINCT r.log_id) AS active_30d
FROM days d LEFT JOIN received r ON r.day <= d.day AND r.day > d.day - 30 GROUP BY d.day"""
