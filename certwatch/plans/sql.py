"""Expected results as SQL (DuckDB dialect): what each job returns.

Each constant is a standalone query over the input tables registered as views
under their names (endpoints, handshakes, observations, audit_results). The
tests run these in DuckDB and compare them with the Spark jobs. Shared
fragments spell out the audit's rules once.
"""

from __future__ import annotations

_LABEL = r"[A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?"


def _host_ok(h: str) -> str:
    return (
        f"coalesce(regexp_full_match({h}, '{_LABEL}(\\.{_LABEL})*\\n?') "
        f"AND length(regexp_replace({h}, '\\n$', '')) <= 253, false)"
    )


def _category_label(h: str, e: str) -> tuple[str, str]:
    t = f"lower(coalesce({e}, ''))"
    rules = [
        (f"NOT {_host_ok(h)}", "DATA_INPUT_ERROR", "Invalid Hostname"),
        (f"contains({t}, 'name or service not known')", "DATA_INPUT_ERROR", "Nonexistent Domain"),
        (f"contains({t}, 'timed out') OR contains({t}, 'refused')", "NETWORK_ERROR", "Unreachable"),
        (f"contains({t}, 'certificate has expired')", "SSL_CERT_ERROR", "Expired"),
        (f"contains({t}, 'self signed')", "SSL_CERT_ERROR", "Self-signed"),
        (f"contains({t}, 'hostname mismatch') OR contains({t}, 'doesn''t match')", "SSL_CERT_ERROR", "Wrong Hostname"),
        (f"contains({t}, 'certificate verify failed')", "SSL_CERT_ERROR", "Untrusted Root"),
    ]
    cat = "CASE " + " ".join(f"WHEN {c} THEN '{k}'" for c, k, _ in rules) + " ELSE 'UNKNOWN_ERROR' END"
    lab = "CASE " + " ".join(f"WHEN {c} THEN '{v}'" for c, _, v in rules) + " ELSE 'Fetch Failed' END"
    return cat, lab


def _parse(t: str) -> str:
    pattern = r"(?i)[a-z]{3} +[0-9]{1,2} +([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] +[0-9]{4} +GMT"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{pattern}') "
        f"THEN try_strptime(regexp_replace({t}, ' +', ' ', 'g'), '%b %d %H:%M:%S %Y GMT') END)"
    )


def _days(later: str, now: str) -> str:
    d = f"(epoch_us({later}) - epoch_us({now}))"
    n = "86400000000"
    return f"CAST(({d} - ((({d} % {n}) + {n}) % {n})) // {n} AS INTEGER)"


def _dn(dn: str, key: str) -> str:
    hits = f"list_filter(list_transform({dn}, lambda r: r[1]), lambda p: p.key = '{key}')"
    return f"(CASE WHEN len({hits}) > 0 THEN {hits}[-1].value ELSE 'N/A' END)"


def _date(ts: str) -> str:
    return f"strftime({ts}, '%Y-%m-%d')"


def _status(na: str, now: str, days: str, threshold: int = 30) -> str:
    return (
        f"CASE WHEN {now} > {na} THEN 'expired' WHEN {days} <= {threshold} "
        f"THEN 'expiring soon' ELSE 'valid' END"
    )


_OBS_NAIVE = (
    "SELECT *, timezone('UTC', observed_at) AS obs_utc FROM observations"
)


def _assess(source: str, now: str, stamp: str = "2024-02-01 12:00:00", keep: str = "") -> str:
    """Assessment of rows of ``source`` (a subquery with hostname, port, obs_utc, ...)."""
    cat, lab = _category_label("hostname", "msg")
    return f"""
WITH p AS (
  SELECT *, {_parse('not_before')} AS nb, {_parse('not_after')} AS na,
         coalesce(error, 'unparsable certificate') AS msg, {now} AS now_ts
  FROM ({source})
), g AS (
  SELECT *, (error IS NULL AND nb IS NOT NULL AND na IS NOT NULL) AS ok,
         {_days('na', 'now_ts')} AS days, {cat} AS cat, {lab} AS lab
  FROM p
)
SELECT hostname, port, ok AS is_valid,
  CASE WHEN ok THEN {_dn('issuer', 'organizationName')} ELSE 'N/A' END AS cert_issuer,
  CASE WHEN ok THEN {_dn('subject', 'commonName')} ELSE 'N/A' END AS cert_subject,
  CASE WHEN ok THEN {_date('nb')} ELSE 'N/A' END AS valid_from,
  CASE WHEN ok THEN {_date('na')} ELSE 'N/A' END AS valid_to,
  CASE WHEN ok THEN days END AS days_to_expiry,
  CASE WHEN ok THEN {_status('na', 'now_ts', 'days')}
       WHEN lab = 'Expired' THEN 'expired' ELSE 'invalid' END AS cert_status,
  CASE WHEN ok THEN 'SSL_CERT_OK' ELSE cat END AS issue_category,
  CASE WHEN ok THEN '' ELSE msg END AS error_message,
  CASE WHEN ok THEN 'NO_ALERT' ELSE 'INVALID_ALERT' END AS alert_type,
  '{stamp}' AS run_date{keep}
FROM g
"""


RESULT_COLS = (
    "hostname, port, is_valid, cert_issuer, cert_subject, valid_from, valid_to, days_to_expiry, "
    "cert_status, issue_category, error_message, alert_type, run_date"
)
_LATEST = "SELECT * FROM audit_results WHERE run_date = (SELECT max(run_date) FROM audit_results)"
_EXPIRED = "contains(lower(cert_status), 'expired')"
_EXPIRING = "contains(lower(cert_status), 'expiring')"
_INVALID = "(issue_category <> 'SSL_CERT_OK' AND NOT contains(lower(cert_status), 'expired'))"
_LOWER_COLS = RESULT_COLS.replace("cert_status,", "lower(cert_status) AS cert_status,")

SCAN_HOSTS = "SELECT hostname, port FROM endpoints"
READ_SNAPSHOT = f"SELECT {RESULT_COLS} FROM audit_results"
WRITE_SNAPSHOT = READ_SNAPSHOT

VALIDATE_HOSTNAME = f"SELECT hostname, port, {_host_ok('hostname')} AS is_valid_hostname FROM endpoints"

_CAT, _LAB = _category_label("hostname", "error")
CLASSIFY_ERROR = (
    f"SELECT hostname, port, observed_at, error, {_CAT} AS issue_category, {_LAB} AS error_label "
    "FROM observations WHERE error IS NOT NULL"
)

NORMALIZE_STATUS = """
SELECT hostname, port, run_date, cert_status,
  CASE WHEN cert_status IS NULL THEN 'invalid'
       WHEN contains(lower(cert_status), 'invalid') THEN 'invalid'
       WHEN contains(lower(cert_status), 'expired') THEN 'expired'
       WHEN contains(lower(cert_status), 'expiring') THEN 'expiring soon'
       WHEN contains(lower(cert_status), 'valid') THEN 'valid'
       ELSE 'invalid' END AS normalized_status
FROM audit_results
"""

PARSE_VALIDITY = (
    f"SELECT hostname, port, observed_at, {_parse('not_before')} AS not_before_ts, "
    f"{_parse('not_after')} AS not_after_ts FROM observations WHERE error IS NULL"
)

DAYS_TO_EXPIRY = f"""
SELECT hostname, port, observed_at, na AS not_after, {_days('na', 'obs_utc')} AS days_to_expiry
FROM (SELECT *, {_parse('not_after')} AS na FROM ({_OBS_NAIVE}) WHERE error IS NULL)
WHERE na IS NOT NULL
"""

EXPIRY_STATUS = f"""
SELECT hostname, port, observed_at, days AS days_to_expiry, {_status('na', 'obs_utc', 'days')} AS cert_status
FROM (SELECT *, {_days('na', 'obs_utc')} AS days FROM
      (SELECT *, {_parse('not_after')} AS na FROM ({_OBS_NAIVE}) WHERE error IS NULL) WHERE na IS NOT NULL)
"""

EXTRACT_ISSUER = (
    f"SELECT hostname, port, observed_at, {_dn('issuer', 'organizationName')} AS cert_issuer "
    "FROM observations WHERE error IS NULL"
)
EXTRACT_SUBJECT = (
    f"SELECT hostname, port, observed_at, {_dn('subject', 'commonName')} AS cert_subject "
    "FROM observations WHERE error IS NULL"
)

FORMAT_VALIDITY = f"""
SELECT hostname, port, observed_at, {_date('nb')} AS valid_from, {_date('na')} AS valid_to
FROM (SELECT *, {_parse('not_before')} AS nb, {_parse('not_after')} AS na FROM observations WHERE error IS NULL)
WHERE nb IS NOT NULL AND na IS NOT NULL
"""

LOWERCASE_STATUS = f"SELECT {_LOWER_COLS} FROM audit_results"
LATEST_RUN_DATE = "SELECT max(run_date) AS run_date FROM audit_results"
FILTER_LATEST_RUN = f"SELECT {RESULT_COLS} FROM ({_LATEST})"
FILTER_EXPIRED = f"SELECT {_LOWER_COLS} FROM audit_results WHERE {_EXPIRED}"
FILTER_EXPIRING = f"SELECT {_LOWER_COLS} FROM audit_results WHERE {_EXPIRING}"
FILTER_INVALID = f"SELECT {_LOWER_COLS} FROM audit_results WHERE {_INVALID}"

REPORT_SUMMARY = f"""
SELECT count(*) FILTER (WHERE {_EXPIRED}) AS expired,
       count(*) FILTER (WHERE {_EXPIRING}) AS expiring_soon,
       count(*) FILTER (WHERE {_INVALID}) AS invalid
FROM ({_LATEST})
"""

REPORT_SECTIONS = f"""
WITH s AS ({REPORT_SUMMARY}), t AS (
  SELECT 1 AS section_order, 'Expired Certificates' AS title, expired AS row_count FROM s
  UNION ALL SELECT 2, 'Expiring Soon Certificates', expiring_soon FROM s
  UNION ALL SELECT 3, 'Invalid Certificates', invalid FROM s
)
SELECT section_order, title, row_count,
       CASE WHEN row_count = 0 THEN 'No ' || lower(title) || '.' END AS empty_message
FROM t
"""

REPORT_EXPIRED = f"SELECT hostname, port, cert_issuer, valid_to FROM ({_LATEST}) WHERE {_EXPIRED}"
REPORT_EXPIRING = (
    f"SELECT hostname, port, cert_issuer, valid_to, days_to_expiry FROM ({_LATEST}) WHERE {_EXPIRING}"
)
REPORT_INVALID = f"SELECT hostname, port, error_message FROM ({_LATEST}) WHERE {_INVALID}"

AUDIT_REPORT = f"""
SELECT 'expired' AS section, hostname, port, cert_issuer, valid_to, NULL::INTEGER AS days_to_expiry,
       NULL::VARCHAR AS error_message FROM ({_LATEST}) WHERE {_EXPIRED}
UNION ALL
SELECT 'expiring', hostname, port, cert_issuer, valid_to, days_to_expiry, NULL
FROM ({_LATEST}) WHERE {_EXPIRING}
UNION ALL
SELECT 'invalid', hostname, port, NULL, NULL, NULL, error_message FROM ({_LATEST}) WHERE {_INVALID}
"""

ASSESS_PROBE_LOG = _assess(_OBS_NAIVE, "obs_utc")

_PROBE = """
WITH h AS (
  SELECT DISTINCT ON (hostname, port, attempt) * FROM handshakes
), j AS (
  SELECT e.hostname, e.port,
         a1.attempt IS NOT NULL AS has1, a1.error AS e1, a1.error IS NULL AND a1.attempt IS NOT NULL AS ok1,
         a2.attempt IS NOT NULL AS has2, a2.error AS e2, a2.error IS NULL AND a2.attempt IS NOT NULL AS ok2,
         a1.responded_at AS r1, a2.responded_at AS r2,
         a1.not_before AS nb1, a1.not_after AS na1, a1.issuer AS i1, a1.subject AS s1,
         a2.not_before AS nb2, a2.not_after AS na2, a2.issuer AS i2, a2.subject AS s2
  FROM endpoints e
  LEFT JOIN h a1 ON a1.attempt = 1 AND a1.hostname IS NOT DISTINCT FROM e.hostname AND a1.port IS NOT DISTINCT FROM e.port
  LEFT JOIN h a2 ON a2.attempt = 2 AND a2.hostname IS NOT DISTINCT FROM e.hostname AND a2.port IS NOT DISTINCT FROM e.port
)
SELECT hostname, port,
  CASE WHEN ok1 THEN r1 ELSE r2 END AS observed_at,
  CASE WHEN ok1 THEN 1 ELSE 2 END AS attempts,
  CASE WHEN ok1 THEN nb1 WHEN ok2 THEN nb2 END AS not_before,
  CASE WHEN ok1 THEN na1 WHEN ok2 THEN na2 END AS not_after,
  CASE WHEN ok1 THEN i1 WHEN ok2 THEN i2 END AS issuer,
  CASE WHEN ok1 THEN s1 WHEN ok2 THEN s2 END AS subject,
  CASE WHEN ok1 OR ok2 THEN NULL WHEN has2 THEN e2 ELSE 'no response recorded' END AS error,
  CASE WHEN ok1 THEN NULL WHEN has1 THEN e1 ELSE 'no response recorded' END AS first_error
FROM j
"""

PROBE_ENDPOINTS = (
    "SELECT hostname, port, observed_at, attempts, not_before, not_after, issuer, subject, error "
    f"FROM ({_PROBE})"
)
PROBE_RETRY = f"SELECT hostname, port, first_error, attempts, error FROM ({_PROBE})"
RESUME_PROBE_AFTER_STOP = PROBE_ENDPOINTS

CERTIFICATE_AUDIT_RUN = _assess(
    f"SELECT * FROM ({PROBE_ENDPOINTS})", "TIMESTAMP '2024-02-01 12:00:00'"
)

_NEWEST = "ORDER BY observed_at DESC, received_at DESC"
_OBS_COLS = (
    "hostname, port, observed_at, received_at, attempts, peer_address, serial_number, "
    "not_before, not_after, issuer, subject, error"
)
_DEDUPED = (
    "SELECT hostname, port, observed_at, min(received_at) AS received_at, attempts, peer_address, "
    "serial_number, not_before, not_after, issuer, subject, error FROM observations "
    "GROUP BY ALL"
)

LATEST_OBSERVATION_PER_ENDPOINT = f"""
SELECT hostname, port, observed_at, received_at, attempts, error, not_after, probe_count
FROM (SELECT *, count(*) OVER (PARTITION BY hostname, port) AS probe_count,
             row_number() OVER (PARTITION BY hostname, port {_NEWEST}) AS rn FROM observations)
WHERE rn = 1
"""

DEDUPE_OBSERVATIONS = f"SELECT {_OBS_COLS} FROM ({_DEDUPED})"

EXPIRY_CALENDAR = f"""
WITH ok AS (
  SELECT *, {_parse('not_after')} AS na FROM observations WHERE error IS NULL
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY hostname, port {_NEWEST}) AS rn FROM ok WHERE na IS NOT NULL
)
SELECT CAST(na AS DATE) AS expiry_date, count(*) AS endpoints FROM latest
WHERE rn = 1 AND CAST(na AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-03-02'
GROUP BY 1
"""

ISSUER_SHARE = f"""
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY hostname, port {_NEWEST}) AS rn
  FROM observations WHERE error IS NULL
), per AS (
  SELECT {_dn('issuer', 'organizationName')} AS cert_issuer, count(*) AS endpoints FROM latest WHERE rn = 1 GROUP BY 1
)
SELECT cert_issuer, endpoints, endpoints / sum(endpoints) OVER () AS share FROM per
"""

FAILURE_BREAKDOWN = f"""
SELECT {_CAT} AS issue_category, {_LAB} AS error_label, count(*) AS probes,
       count(DISTINCT {{'h': hostname, 'p': port}}) AS endpoints
FROM observations WHERE error IS NOT NULL GROUP BY 1, 2
"""

TOP_FAILING_ENDPOINTS = """
SELECT hostname, port, failures, rank FROM (
  SELECT hostname, port, count(*) AS failures, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM observations WHERE error IS NOT NULL GROUP BY hostname, port)
WHERE rank <= 20
"""

PROBE_SUCCESS_RATE = f"""
SELECT hostname, port, count(*) AS probes, count(*) FILTER (WHERE error IS NULL) AS successes,
       count(*) FILTER (WHERE error IS NULL) / count(*) AS success_rate
FROM ({_DEDUPED}) GROUP BY hostname, port
"""

_ORDER = "observed_at, received_at, error NULLS FIRST, not_before NULLS FIRST, not_after NULLS FIRST"
_SEQ = f"PARTITION BY hostname, port ORDER BY {_ORDER}"

STATUS_TRANSITIONS = f"""
WITH a AS ({_assess(f"SELECT *, timezone('UTC', observed_at) AS obs_utc FROM ({_DEDUPED})", "obs_utc", keep=", observed_at, received_at, error, not_before, not_after")}),
s AS (SELECT *, lag(cert_status) OVER ({_SEQ}) AS prev FROM a)
SELECT hostname, port, observed_at, prev AS from_status, cert_status AS to_status
FROM s WHERE prev IS NOT NULL AND prev <> cert_status
"""

RENEWAL_EVENTS = f"""
WITH ok AS (
  SELECT hostname, port, observed_at, received_at, error, not_before, not_after,
         timezone('UTC', observed_at) AS obs_utc,
         {_parse('not_after')} AS na FROM ({_DEDUPED}) WHERE error IS NULL
), s AS (SELECT *, lag(na) OVER ({_SEQ}) AS prev FROM ok WHERE na IS NOT NULL)
SELECT hostname, port, observed_at, timezone('UTC', prev) AS old_not_after, timezone('UTC', na) AS new_not_after,
       {_days('prev', 'obs_utc')} AS days_left
FROM s WHERE prev IS NOT NULL AND na > prev
"""

ISSUER_CHANGES = f"""
WITH ok AS (
  SELECT hostname, port, observed_at, received_at, error, not_before, not_after,
         {_dn('issuer', 'organizationName')} AS cert_issuer
  FROM ({_DEDUPED}) WHERE error IS NULL
), s AS (SELECT *, lag(cert_issuer) OVER ({_SEQ}, cert_issuer NULLS FIRST) AS prev,
                row_number() OVER ({_SEQ}, cert_issuer NULLS FIRST) AS rn FROM ok)
SELECT hostname, port, observed_at, prev AS old_issuer, cert_issuer AS new_issuer
FROM s WHERE rn > 1 AND prev IS DISTINCT FROM cert_issuer
"""

FAILURE_EPISODES = f"""
WITH d AS (
  SELECT *, error IS NOT NULL AS fail,
         sum(CASE WHEN error IS NULL THEN 1 ELSE 0 END) OVER ({_SEQ} ROWS UNBOUNDED PRECEDING) AS succ,
         lead(observed_at) OVER ({_SEQ}) AS next_at,
         lead(error IS NOT NULL) OVER ({_SEQ}) AS next_fail,
         {_LAB} AS label
  FROM ({_DEDUPED})
)
SELECT hostname, port, min(observed_at) AS started_at, max(observed_at) AS last_failed_at, count(*) AS probes,
       max(CASE WHEN next_fail = false THEN next_at END) AS recovered_at,
       arg_max(label, (CASE WHEN next_fail IS DISTINCT FROM true THEN 1 ELSE 0 END, observed_at, received_at,
                       coalesce(error, ''), coalesce(not_before, ''), coalesce(not_after, ''))) AS last_label
FROM d WHERE fail GROUP BY hostname, port, succ
"""

DUPLICATE_INVENTORY_ENTRIES = """
SELECT hostname, port, count(*) AS listings, count(DISTINCT owner) AS owners,
       count(*) - count(DISTINCT {'h': hostname, 'p': port, 'o': owner, 'e': environment, 'a': added_at}) AS exact_copies
FROM endpoints GROUP BY hostname, port HAVING count(*) >= 2
"""

INVENTORY_QUARANTINE = f"""
SELECT hostname, port, owner, environment, added_at,
  CASE WHEN r IS NULL THEN 'accepted' ELSE 'quarantined' END AS status, r AS reason
FROM (SELECT *, CASE WHEN hostname IS NULL OR hostname = '' THEN 'null_hostname'
                     WHEN NOT {_host_ok('hostname')} THEN 'invalid_hostname'
                     WHEN port IS NULL THEN 'null_port'
                     WHEN port < 1 OR port > 65535 THEN 'port_out_of_range' END AS r FROM endpoints)
"""

ENDPOINTS_NEVER_OBSERVED = """
SELECT DISTINCT hostname, port FROM endpoints e
WHERE NOT EXISTS (SELECT 1 FROM observations o
                  WHERE o.hostname IS NOT DISTINCT FROM e.hostname AND o.port IS NOT DISTINCT FROM e.port)
"""

UNLISTED_OBSERVED_ENDPOINTS = """
SELECT hostname, port, count(*) AS probes FROM observations o
WHERE NOT EXISTS (SELECT 1 FROM endpoints e
                  WHERE o.hostname IS NOT DISTINCT FROM e.hostname AND o.port IS NOT DISTINCT FROM e.port)
GROUP BY hostname, port
"""

_BUCKET_COUNTS = (
    f"count(*) FILTER (WHERE {_EXPIRED}) AS expired, count(*) FILTER (WHERE {_EXPIRING}) AS expiring_soon, "
    f"count(*) FILTER (WHERE {_INVALID}) AS invalid"
)

RUN_SUMMARY_HISTORY = f"SELECT run_date, count(*) AS rows, {_BUCKET_COUNTS} FROM audit_results GROUP BY run_date"

_RUN_FINDINGS = f"""
SELECT DISTINCT run_date, hostname, port, 'expired' AS bucket FROM audit_results WHERE {_EXPIRED}
UNION SELECT DISTINCT run_date, hostname, port, 'expiring' FROM audit_results WHERE {_EXPIRING}
UNION SELECT DISTINCT run_date, hostname, port, 'invalid' FROM audit_results WHERE {_INVALID}
"""
_LP = """
L AS (SELECT max(run_date) AS d FROM audit_results),
P AS (SELECT max(run_date) AS d FROM audit_results WHERE run_date < (SELECT d FROM L))
"""

NEW_FINDINGS_SINCE_PREVIOUS_RUN = f"""
WITH f AS ({_RUN_FINDINGS}), {_LP}
SELECT hostname, port, bucket FROM f a WHERE run_date = (SELECT d FROM L)
AND NOT EXISTS (SELECT 1 FROM f b WHERE b.run_date = (SELECT d FROM P) AND b.bucket = a.bucket
                AND b.hostname IS NOT DISTINCT FROM a.hostname AND b.port IS NOT DISTINCT FROM a.port)
"""

RESOLVED_FINDINGS_SINCE_PREVIOUS_RUN = f"""
WITH f AS ({_RUN_FINDINGS}), {_LP}
SELECT hostname, port, bucket FROM f a WHERE run_date = (SELECT d FROM P)
AND NOT EXISTS (SELECT 1 FROM f b WHERE b.run_date = (SELECT d FROM L) AND b.bucket = a.bucket
                AND b.hostname IS NOT DISTINCT FROM a.hostname AND b.port IS NOT DISTINCT FROM a.port)
"""

FINDINGS_BY_OWNER = f"""
WITH o AS (SELECT DISTINCT hostname, port, coalesce(owner, 'unowned') AS owner FROM endpoints),
r AS (
  SELECT coalesce(o.owner, 'unlisted') AS owner, l.cert_status, l.issue_category
  FROM ({_LATEST}) l LEFT JOIN o
  ON o.hostname IS NOT DISTINCT FROM l.hostname AND o.port IS NOT DISTINCT FROM l.port
)
SELECT owner, {_BUCKET_COUNTS} FROM r GROUP BY owner
HAVING count(*) FILTER (WHERE {_EXPIRED} OR {_EXPIRING} OR {_INVALID}) > 0
"""

AUDIT_RUN_FROM_PROBE_LOG = _assess(
    f"SELECT *, timezone('UTC', observed_at) AS obs_utc FROM ({LATEST_OBSERVATION_PER_ENDPOINT.replace('SELECT hostname, port, observed_at, received_at, attempts, error, not_after, probe_count', 'SELECT *', 1)})",
    "obs_utc",
)

_LATEST_OBS = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY hostname, port "
    f"{_NEWEST}) AS rn FROM observations) WHERE rn = 1"
)
_LATEST_ASSESSED = _assess(
    f"SELECT *, timezone('UTC', observed_at) AS obs_utc FROM ({_LATEST_OBS})",
    "obs_utc",
    keep=", observed_at, received_at",
)

UPSERT_ENDPOINT_STATE = (
    "SELECT hostname, port, observed_at, received_at, cert_status, issue_category, days_to_expiry, valid_to "
    f"FROM ({_LATEST_ASSESSED})"
)
STREAMING_ENDPOINT_STATUS = (
    f"SELECT hostname, port, observed_at, cert_status, issue_category, days_to_expiry FROM ({_LATEST_ASSESSED})"
)

STREAMING_HOURLY_FAILURE_COUNTS = f"""
SELECT to_timestamp(floor(epoch(observed_at) / 3600) * 3600) AS window_start, {_CAT} AS issue_category,
       count(*) AS failures
FROM observations
WHERE error IS NOT NULL AND epoch_us(received_at) - epoch_us(observed_at) <= 21600000000
GROUP BY 1, 2
"""

STREAMING_DEDUPE_OBSERVATIONS = DEDUPE_OBSERVATIONS

STREAMING_EXPIRY_ALERTS = f"""
WITH ok AS (
  SELECT *, timezone('UTC', observed_at) AS obs_utc, {_parse('not_after')} AS na
  FROM observations WHERE error IS NULL
), cert AS (
  SELECT 'certificate' AS alert_kind, hostname, port, not_after, received_at, observed_at AS alert_at,
         {_status('na', 'obs_utc', _days('na', 'obs_utc'))} AS status, {_days('na', 'obs_utc')} AS days_to_expiry
  FROM ok WHERE na IS NOT NULL
), c AS (
  SELECT * FROM cert WHERE status IN ('expiring soon', 'expired')
  UNION ALL
  SELECT 'expired_failure', hostname, port, NULL, received_at, observed_at, 'expired', NULL
  FROM observations WHERE error IS NOT NULL AND {_LAB} = 'Expired'
)
SELECT DISTINCT ON (alert_kind, hostname, port, not_after)
       alert_kind, hostname, port, not_after, alert_at, status, days_to_expiry
FROM c ORDER BY alert_kind, hostname, port, not_after, received_at, alert_at
"""

APPEND_RUN_TO_HISTORY = f"""
SELECT {RESULT_COLS} FROM audit_results WHERE run_date <> '2024-02-01 12:00:00'
UNION ALL
SELECT {RESULT_COLS} FROM ({CERTIFICATE_AUDIT_RUN})
"""

CERTIFICATE_LIFETIMES = f"""
WITH ok AS (
  SELECT hostname, port, serial_number, {_dn('issuer', 'organizationName')} AS cert_issuer,
         {_parse('not_before')} AS nb, {_parse('not_after')} AS na
  FROM observations WHERE error IS NULL
), good AS (SELECT * FROM ok WHERE nb IS NOT NULL AND na IS NOT NULL),
certs AS (SELECT DISTINCT cert_issuer, serial_number, nb, na, {_days('na', 'nb')} AS days FROM good),
per_cert AS (
  SELECT cert_issuer, count(*) AS certificates, min(days) AS min_lifetime_days, max(days) AS max_lifetime_days,
         count(*) FILTER (WHERE days > 398) AS long_lived
  FROM certs GROUP BY cert_issuer
), per_endpoint AS (
  SELECT cert_issuer, count(DISTINCT {{'h': hostname, 'p': port}}) AS endpoints FROM good GROUP BY cert_issuer
)
SELECT c.cert_issuer, certificates, endpoints, min_lifetime_days, max_lifetime_days, long_lived
FROM per_cert c JOIN per_endpoint e ON c.cert_issuer IS NOT DISTINCT FROM e.cert_issuer
"""

STALE_ENDPOINTS = """
SELECT hostname, port, last_observed_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2024-02-01 12:00:00+00') - epoch_us(last_observed_at)) / 3600000000) AS BIGINT) AS hours_since
FROM (SELECT hostname, port, max(observed_at) AS last_observed_at FROM observations GROUP BY hostname, port)
WHERE epoch_us(TIMESTAMPTZ '2024-02-01 12:00:00+00') - epoch_us(last_observed_at) > 86400000000
"""

ENDPOINT_HOSTNAME_MISMATCH = f"""
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY hostname, port {_NEWEST}) AS rn FROM observations WHERE error IS NULL
), named AS (
  SELECT hostname, port, observed_at, {_dn('subject', 'commonName')} AS cert_subject,
         regexp_extract(lower(hostname), '(?s)\\A[^.]+\\.(.+)\\z', 1) AS parent
  FROM latest WHERE rn = 1
)
SELECT hostname, port, observed_at, cert_subject FROM named
WHERE NOT coalesce(lower(hostname) = lower(cert_subject)
   OR (starts_with(lower(cert_subject), '*.') AND parent <> '' AND parent = substr(lower(cert_subject), 3)), false)
"""


_RUNS = "SELECT unnest(generate_series(TIMESTAMP '2023-11-04 12:00:00', TIMESTAMP '2024-02-01 12:00:00', INTERVAL 1 DAY)) AS run_at"
_KNOWN = f"""
SELECT * FROM (SELECT o.*, run_at FROM ({_OBS_NAIVE}) o JOIN ({_RUNS}) ON obs_utc <= run_at)
QUALIFY row_number() OVER (PARTITION BY hostname, port, run_at
  ORDER BY obs_utc DESC, received_at DESC, error DESC NULLS LAST, not_before DESC NULLS LAST, not_after DESC NULLS LAST) = 1
"""
BACKFILL_DAILY_RUNS = f"""
SELECT * EXCLUDE (run_date, run_at), strftime(run_at, '%Y-%m-%d %H:%M:%S') AS run_date
FROM ({_assess(_KNOWN, "run_at", keep=", run_at")})
"""

CATALOG_AUDIT_RUN = CERTIFICATE_AUDIT_RUN

RENEWAL_FORECAST = f"""
WITH ok AS (
  SELECT *, row_number() OVER ({_SEQ}) AS n FROM (SELECT *, {_parse('not_after')} AS na FROM ({_DEDUPED}) WHERE error IS NULL) WHERE na IS NOT NULL
), s AS (
  SELECT *, lag(na) OVER (PARTITION BY hostname, port ORDER BY n) AS old,
         min(na) OVER (PARTITION BY hostname, port ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS lowest FROM ok
), e AS (
  SELECT hostname, port, count(*) FILTER (WHERE lasting) AS renewals,
         min({_days('old', "timezone('UTC', observed_at)")}) FILTER (WHERE lasting) AS usual_days_left, arg_max(na, n) AS last_na
  FROM (SELECT *, na > old AND coalesce(lowest > old, true) AS lasting FROM s) GROUP BY hostname, port
)
SELECT hostname, port, renewals, usual_days_left, timezone('UTC', last_na) AS not_after, {_days('last_na', "TIMESTAMP '2024-02-01 12:00:00'")} AS days_left,
       {_days('last_na', "TIMESTAMP '2024-02-01 12:00:00'")} - usual_days_left AS days_to_renewal,
       {_days('last_na', "TIMESTAMP '2024-02-01 12:00:00'")} < usual_days_left AS overdue
FROM e WHERE renewals > 0
"""

# One repair a round, until no name changes.
CANONICAL_INVENTORY = """
WITH RECURSIVE listed AS (
  SELECT row_number() OVER () AS id, translate(hostname, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name, port, owner, added_at FROM endpoints
), rounds AS (
  SELECT id, name, port, 0 AS n FROM listed
  UNION ALL
  SELECT id, changed, port, n + 1 FROM (
    SELECT *, CASE
      WHEN name <> trim(name, E' \\t\\n\\r') THEN trim(name, E' \\t\\n\\r')
      WHEN starts_with(name, 'https://') THEN substr(name, 9)
      WHEN ends_with(name, '.') THEN left(name, length(name) - 1)
      WHEN ends_with(name, ':' || port) AND length(name) - length(replace(name, ':', '')) = 1 THEN left(name, length(name) - length(':' || port))
      ELSE name END AS changed
    FROM rounds) WHERE changed <> name
), repaired AS (SELECT id, arg_max(name, n) AS name FROM rounds GROUP BY id)
SELECT repaired.name AS hostname, port, coalesce(list_sort(list(DISTINCT owner) FILTER (WHERE owner IS NOT NULL)), []) AS owners,
       count(*) AS listings, min(added_at) AS first_added_at
FROM listed JOIN repaired USING (id) WHERE repaired.name <> '' AND port BETWEEN 1 AND 65535 GROUP BY ALL
"""

_NOON = "TIMESTAMP '2024-02-01 12:00:00'"
_RUN_AT = "try_strptime(run_date, '%Y-%m-%d %H:%M:%S')"

RENEWAL_WORKLIST = f"""
WITH good AS (
  SELECT *, {_parse('not_after')} AS na, {_dn('issuer', 'organizationName')} AS cert_issuer FROM observations WHERE error IS NULL
), used AS (
  SELECT hostname, port, cert_issuer, serial_number, na, {_days('na', _NOON)} AS days_left FROM good WHERE na IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hostname, port
    ORDER BY observed_at DESC, na DESC, serial_number DESC NULLS LAST, cert_issuer DESC NULLS LAST) = 1
), due AS (SELECT * FROM used WHERE days_left <= 30), listed AS (
  SELECT cert_issuer, serial_number, na, days_left,
         list(struct_pack(hostname := hostname, port := port) ORDER BY hostname NULLS FIRST, port NULLS FIRST) AS endpoints
  FROM due GROUP BY cert_issuer, serial_number, na, days_left
), owned AS (
  SELECT cert_issuer, serial_number, na, list(owner ORDER BY owner) AS owners FROM (
    SELECT DISTINCT cert_issuer, serial_number, na, owner FROM due d JOIN endpoints e
    ON d.hostname IS NOT DISTINCT FROM e.hostname AND d.port IS NOT DISTINCT FROM e.port WHERE owner IS NOT NULL
  ) GROUP BY cert_issuer, serial_number, na
)
SELECT l.cert_issuer, l.serial_number, timezone('UTC', l.na) AS not_after, l.days_left, l.endpoints, coalesce(o.owners, []) AS owners
FROM listed l LEFT JOIN owned o ON l.cert_issuer IS NOT DISTINCT FROM o.cert_issuer
  AND l.serial_number IS NOT DISTINCT FROM o.serial_number AND l.na = o.na
"""

RENEWAL_ROLLOUT = f"""
WITH good AS (
  SELECT hostname, port, peer_address, observed_at, serial_number, {_dn('issuer', 'organizationName')} AS cert_issuer FROM observations WHERE error IS NULL
), starts AS (
  SELECT hostname, port, serial_number, cert_issuer, min(observed_at) AS since FROM good GROUP BY hostname, port, serial_number, cert_issuer
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY hostname, port) AS certificates, row_number() OVER (PARTITION BY hostname, port
    ORDER BY since DESC, serial_number DESC NULLS LAST, cert_issuer DESC NULLS LAST) AS place FROM starts
), probes AS (
  SELECT g.*, n.since, g.serial_number IS NOT DISTINCT FROM n.serial_number AND g.cert_issuer IS NOT DISTINCT FROM n.cert_issuer AS newest,
         max(observed_at) OVER (PARTITION BY g.hostname, g.port, g.peer_address) AS last_seen_at
  FROM good g JOIN ranked n ON g.hostname IS NOT DISTINCT FROM n.hostname AND g.port IS NOT DISTINCT FROM n.port AND place = 1 AND certificates > 1
)
SELECT hostname, port, peer_address, since AS new_since, last_seen_at,
       CASE WHEN bool_or(newest) THEN 'renewed' WHEN last_seen_at >= since THEN 'old' ELSE 'not seen since' END AS state
FROM probes WHERE observed_at = last_seen_at GROUP BY hostname, port, peer_address, since, last_seen_at
"""

REMEDIATION_TIMES = f"""
WITH owners AS (SELECT DISTINCT hostname, port, coalesce(owner, 'unowned') AS owner FROM endpoints), runs AS (
  SELECT hostname, port, run_date, {_RUN_AT} AS run_at, bool_or(coalesce({_EXPIRED} OR {_EXPIRING} OR {_INVALID}, false)) AS bad
  FROM audit_results WHERE {_RUN_AT} IS NOT NULL GROUP BY hostname, port, run_date
), problems AS (
  SELECT *, lag(bad, 1, false) OVER (PARTITION BY hostname, port ORDER BY run_at) AS bad_before,
         min(run_at) FILTER (WHERE NOT bad) OVER (PARTITION BY hostname, port ORDER BY run_at ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS fixed_at
  FROM runs
)
SELECT coalesce(o.owner, 'unlisted') AS owner, count(fixed_at) AS fixed, count(*) FILTER (WHERE fixed_at IS NULL) AS open,
       avg(epoch(fixed_at) - epoch(run_at)) / 86400 AS mean_days_to_fix, min(run_date) FILTER (WHERE fixed_at IS NULL) AS oldest_open
FROM problems p LEFT JOIN owners o ON o.hostname IS NOT DISTINCT FROM p.hostname AND o.port IS NOT DISTINCT FROM p.port
WHERE bad AND NOT bad_before GROUP BY 1
"""

_BEFORE_RUN = f"""
SELECT * FROM (SELECT o.*, run_at FROM ({_OBS_NAIVE}) o JOIN (SELECT {_RUN_AT} AS run_at FROM ({LATEST_RUN_DATE})) ON obs_utc <= run_at)
QUALIFY row_number() OVER (PARTITION BY hostname, port
  ORDER BY obs_utc DESC, received_at DESC, error DESC NULLS LAST, not_before DESC NULLS LAST, not_after DESC NULLS LAST) = 1
"""
RECONCILE_RUN_WITH_PROBE_LOG = f"""
WITH stored AS (
  SELECT DISTINCT hostname, port, normalized_status AS stored_status FROM ({NORMALIZE_STATUS}) WHERE run_date = ({LATEST_RUN_DATE})
), probed AS ({_assess(_BEFORE_RUN, "run_at", keep=", observed_at")})
SELECT s.hostname, s.port, stored_status, observed_at, cert_status AS probed_status,
       CASE WHEN observed_at IS NULL THEN 'no probe' WHEN stored_status = cert_status THEN 'agrees' ELSE 'differs' END AS outcome
FROM stored s LEFT JOIN probed p ON s.hostname IS NOT DISTINCT FROM p.hostname AND s.port IS NOT DISTINCT FROM p.port
"""

_ERROR_CATEGORY, _ERROR_LABEL = _category_label("hostname", "error_message")
_SOUND_DATE = "regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({0}, '%Y-%m-%d') IS NOT NULL"
# For each column the rule of results with a certificate, and that of results without one.
_SOUND = {
    "cert_issuer": ("cert_issuer IS NOT NULL", "cert_issuer = 'N/A'"),
    "cert_subject": ("cert_subject IS NOT NULL", "cert_subject = 'N/A'"),
    "valid_from": (_SOUND_DATE.format("valid_from"), "valid_from = 'N/A'"),
    "valid_to": (_SOUND_DATE.format("valid_to"), "valid_to = 'N/A'"),
    "days_to_expiry": ("days_to_expiry IS NOT NULL", "days_to_expiry IS NULL"),
    "cert_status": (
        "cert_status IN ('expired', 'expiring soon', 'valid') AND (days_to_expiry IS NULL OR cert_status = "
        "CASE WHEN days_to_expiry < 0 THEN 'expired' WHEN days_to_expiry <= 30 THEN 'expiring soon' ELSE 'valid' END)",
        f"error_message IS NULL OR cert_status = CASE WHEN ({_ERROR_LABEL}) = 'Expired' THEN 'expired' ELSE 'invalid' END",
    ),
    "issue_category": ("issue_category = 'SSL_CERT_OK'", f"error_message IS NULL OR issue_category = ({_ERROR_CATEGORY})"),
    "error_message": ("error_message = ''", "error_message IS NOT NULL"),
    "alert_type": ("alert_type = 'NO_ALERT'", "alert_type = 'INVALID_ALERT'"),
}
_PROBLEMS = ", ".join(
    f"CASE WHEN NOT coalesce(CASE WHEN is_valid THEN ({valid}) ELSE ({failed}) END, false) THEN '{name}' END" for name, (valid, failed) in _SOUND.items()
)
RESULTS_QUARANTINE = f"SELECT {RESULT_COLS}, list_filter([{_PROBLEMS}], lambda name: name IS NOT NULL) AS problems FROM audit_results"
