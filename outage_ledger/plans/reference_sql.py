"""Reference SQL for the jobs, written for DuckDB over the source tables
registered as views under their own names, with each job's default parameters.

These are independent formulations used to test the Spark plans: the last
disconnect and the following connect are correlated subqueries, orderings are
plain window functions, and the report fan-out is built row by row.
"""

# Contracted cameras, their picked link and names.
CAMERA_SCOPE = """
link AS (
  SELECT camera_id, zone_id, street_id, building_id, unit_id FROM (
    SELECT *, row_number() OVER (PARTITION BY camera_id
      ORDER BY zone_id NULLS LAST, street_id NULLS LAST, building_id NULLS LAST, unit_id NULLS LAST) AS rn
    FROM geo_links WHERE camera_id IS NOT NULL) WHERE rn = 1),
zones AS (SELECT DISTINCT code_id AS zone_id, code_name AS zone_name FROM code_lists WHERE kind = 'zone'),
cams AS (
  SELECT c.camera_id, c.camera_name, l.zone_id, z.zone_name, l.street_id, s.street_name,
         l.building_id, b.building_name, l.unit_id, u.unit_name
  FROM cameras c JOIN link l ON l.camera_id = c.camera_id
  JOIN buildings b ON b.building_id = l.building_id
  LEFT JOIN zones z ON z.zone_id = l.zone_id
  LEFT JOIN streets s ON s.street_id = l.street_id
  LEFT JOIN units u ON u.unit_id = l.unit_id
  WHERE upper(rtrim(b.contract, ' ')) = 'PWD')"""


def outage_ctes(start: str, end: str, as_of: str) -> str:
    """Per contracted camera: last disconnect, first connect after it, effective
    end, minutes and price for the window ``[start, end)`` at ``as_of``."""
    return f"""
off AS (
  SELECT c.*, (SELECT max(i.event_time) FROM incidents i
               WHERE i.camera_id = c.camera_id AND i.message IS NOT NULL
                 AND i.event_time >= TIMESTAMP '{start}' AND i.event_time < TIMESTAMP '{end}'
                 AND contains(lower(i.message), 'channel disconnect')) AS offline_time
  FROM cams c),
onl AS (
  SELECT o.*, (SELECT min(i.event_time) FROM incidents i
               WHERE i.camera_id = o.camera_id AND i.message IS NOT NULL
                 AND i.event_time >= TIMESTAMP '{start}' AND i.event_time < TIMESTAMP '{end}'
                 AND contains(lower(i.message), 'channel connected')
                 AND i.event_time > o.offline_time) AS online_time
  FROM off o),
eff AS (
  SELECT *, CASE WHEN offline_time IS NOT NULL
                 THEN coalesce(online_time, least(TIMESTAMP '{as_of}', TIMESTAMP '{end}')) END AS effective_end_time
  FROM onl),
mins AS (
  SELECT *, CASE WHEN offline_time IS NULL THEN NULL
                 WHEN effective_end_time < offline_time THEN 0
                 ELSE date_diff('minute', date_trunc('minute', offline_time), date_trunc('minute', effective_end_time))
            END::INTEGER AS offline_minutes
  FROM eff),
priced AS (
  SELECT *, CAST(CASE WHEN offline_minutes IS NULL OR offline_minutes < 1440 THEN 0
                      ELSE ceil(offline_minutes / 1440.0) * 500 END AS DECIMAL(18,2)) AS camera_penalty
  FROM mins)"""


REPORT_ROWS = """
report AS (
  SELECT n.nvr_id, n.nvr_alias, n.nvr_ip, p.camera_id, p.camera_name, p.zone_id, p.zone_name, p.street_id,
         p.street_name, p.building_id, p.building_name, p.unit_id, p.unit_name, i.incident_id, i.waiver_id,
         p.offline_time, p.online_time, p.effective_end_time, p.offline_minutes, p.camera_penalty,
         CAST(CASE WHEN i.waiver_id IS NOT NULL THEN 0 ELSE p.camera_penalty END AS DECIMAL(18,2)) AS penalty_amount
  FROM priced p
  LEFT JOIN nvr_channels ch ON ch.camera_id = p.camera_id
  LEFT JOIN nvrs n ON n.nvr_id = ch.nvr_id
  LEFT JOIN incidents i ON i.camera_id = p.camera_id AND i.zone_id = p.zone_id)"""

REPORT_COLS = """nvr_id, nvr_alias, nvr_ip, camera_id, camera_name, zone_id, zone_name, street_id, street_name,
  building_id, building_name, unit_id, unit_name, incident_id, waiver_id, offline_time, online_time,
  effective_end_time, offline_minutes, penalty_amount"""

DEFAULT_REPORT = "WITH " + CAMERA_SCOPE + "," + outage_ctes("2024-03-01", "2024-04-01", "2024-04-15") + "," + REPORT_ROWS

CONTRACTED_CAMERAS = "WITH " + CAMERA_SCOPE + " SELECT * FROM cams"

CAMERA_RECORDERS = """
SELECT c.camera_id, n.nvr_id, n.nvr_alias, n.nvr_ip
FROM cameras c LEFT JOIN nvr_channels ch ON ch.camera_id = c.camera_id LEFT JOIN nvrs n ON n.nvr_id = ch.nvr_id"""

MESSAGE_FLAGS = """
SELECT incident_id, coalesce(contains(lower(message), 'channel disconnect'), false) AS is_disconnect,
       coalesce(contains(lower(message), 'channel connected'), false) AS is_connect
FROM incidents"""

CAMERA_OUTAGES = DEFAULT_REPORT + """
SELECT camera_id, offline_time, online_time, effective_end_time, offline_minutes, camera_penalty AS penalty_amount
FROM priced"""

PENALTY_REPORT_BUILD = DEFAULT_REPORT + " SELECT " + REPORT_COLS + " FROM report"

REPORT_FANOUT_FACTORS = DEFAULT_REPORT + """
SELECT p.camera_id, f.channels, f.matching_incidents, f.waived_matching,
       greatest(f.channels, 1) * greatest(f.matching_incidents, 1) AS report_rows,
       p.camera_penalty,
       (SELECT CAST(coalesce(sum(r.penalty_amount), 0) AS DECIMAL(18,2)) FROM report r WHERE r.camera_id = p.camera_id)
         AS report_penalty
FROM priced p, LATERAL (SELECT
  (SELECT count(*) FROM nvr_channels ch WHERE ch.camera_id = p.camera_id) AS channels,
  (SELECT count(*) FROM incidents i WHERE i.camera_id = p.camera_id AND i.zone_id = p.zone_id) AS matching_incidents,
  (SELECT count(*) FROM incidents i WHERE i.camera_id = p.camera_id AND i.zone_id = p.zone_id
     AND i.waiver_id IS NOT NULL) AS waived_matching) f"""

DASHBOARD_KPIS = DEFAULT_REPORT + """
SELECT (SELECT count(*) FROM code_lists WHERE kind = 'zone') AS total_zones,
       (SELECT count(*) FROM streets) AS total_streets,
       (SELECT count(*) FROM units) AS total_units,
       (SELECT count(*) FROM incidents WHERE status_id = 1) AS total_open_incidents,
       (SELECT count(*) FROM incidents WHERE status_id = 2) AS total_closed_incidents,
       (SELECT CAST(coalesce(sum(penalty_amount), 0) AS DECIMAL(18,2)) FROM report) AS total_penalty"""

PENALTY_BY_ZONE = DEFAULT_REPORT + """
SELECT z.zone_id, z.zone_name, count(r.camera_id) AS report_rows, count(DISTINCT r.camera_id) AS cameras,
       CAST(coalesce(sum(r.penalty_amount), 0) AS DECIMAL(18,2)) AS total_penalty
FROM (SELECT code_id AS zone_id, code_name AS zone_name FROM code_lists WHERE kind = 'zone') z
LEFT JOIN report r ON r.zone_id = z.zone_id
GROUP BY z.zone_id, z.zone_name
UNION ALL
SELECT NULL, NULL, count(*), count(DISTINCT camera_id), CAST(coalesce(sum(penalty_amount), 0) AS DECIMAL(18,2))
FROM report WHERE zone_id IS NULL OR zone_id NOT IN (SELECT code_id FROM code_lists WHERE kind = 'zone')
HAVING count(*) > 0"""

PENALTY_BY_RECORDER = DEFAULT_REPORT + """
SELECT nvr_id, max(nvr_alias) AS nvr_alias, count(*) AS report_rows, count(DISTINCT camera_id) AS cameras,
       count(DISTINCT CASE WHEN penalty_amount > 0 THEN camera_id END) AS cameras_penalized,
       CAST(sum(penalty_amount) AS DECIMAL(18,2)) AS total_penalty
FROM report GROUP BY nvr_id"""

PENALTY_PER_CAMERA_ONCE = DEFAULT_REPORT + """
SELECT (SELECT count(*) FROM priced) AS cameras_in_report,
       (SELECT count(offline_time) FROM priced) AS cameras_with_outage,
       (SELECT count(*) FROM priced WHERE camera_penalty > 0) AS cameras_penalized,
       (SELECT CAST(coalesce(sum(camera_penalty), 0) AS DECIMAL(18,2)) FROM priced) AS penalty_once,
       (SELECT CAST(coalesce(sum(penalty_amount), 0) AS DECIMAL(18,2)) FROM report) AS penalty_report"""

ZONE_DASHBOARD_GRID = DEFAULT_REPORT + """
SELECT z.code_id AS zone_id, z.code_name AS zone_name,
       (SELECT count(*) FROM incidents i WHERE i.zone_id = z.code_id AND i.status_id = 1) AS open_incidents,
       (SELECT count(*) FROM incidents i WHERE i.zone_id = z.code_id AND i.status_id = 2) AS closed_incidents,
       (SELECT CAST(coalesce(sum(r.penalty_amount), 0) AS DECIMAL(18,2)) FROM report r WHERE r.zone_id = z.code_id)
         AS total_penalty
FROM code_lists z WHERE z.kind = 'zone'"""

CAMERA_PENALTY_RANKING = DEFAULT_REPORT + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY camera_penalty DESC, offline_minutes DESC NULLS LAST, camera_id) AS INTEGER)
           AS rank, camera_id, camera_name, offline_time, offline_minutes, camera_penalty AS penalty_amount
  FROM priced WHERE camera_penalty > 0) WHERE rank <= 100"""

TARIFF_SENSITIVITY = DEFAULT_REPORT + """,
tariffs AS (SELECT * FROM (VALUES (1440, 1440, 500.0), (720, 1440, 500.0), (1440, 720, 250.0), (60, 60, 25.0))
            t(threshold_minutes, unit_minutes, rate))
SELECT t.threshold_minutes::INTEGER AS threshold_minutes, t.unit_minutes::INTEGER AS unit_minutes,
       CAST(t.rate AS DECIMAL(18,2)) AS rate,
       (SELECT CAST(coalesce(sum(CASE WHEN p.offline_minutes IS NULL OR p.offline_minutes < t.threshold_minutes THEN 0
                  ELSE ceil(p.offline_minutes / t.unit_minutes::DOUBLE) * t.rate END), 0) AS DECIMAL(18,2)) FROM priced p)
         AS penalty_once,
       (SELECT CAST(coalesce(sum(CASE WHEN r.waiver_id IS NOT NULL OR r.offline_minutes IS NULL
                  OR r.offline_minutes < t.threshold_minutes THEN 0
                  ELSE ceil(r.offline_minutes / t.unit_minutes::DOUBLE) * t.rate END), 0) AS DECIMAL(18,2)) FROM report r)
         AS penalty_report
FROM tariffs t"""

CAMERAS_WITHOUT_RECORDER = "WITH " + CAMERA_SCOPE + """
SELECT c.camera_id, (SELECT count(*) FROM nvr_channels ch WHERE ch.camera_id = c.camera_id) AS channels,
       CASE WHEN (SELECT count(*) FROM nvr_channels ch WHERE ch.camera_id = c.camera_id) = 0 THEN 'no_channel'
            ELSE 'dangling_recorder' END AS reason
FROM cams c
WHERE NOT EXISTS (SELECT 1 FROM nvr_channels ch JOIN nvrs n ON n.nvr_id = ch.nvr_id WHERE ch.camera_id = c.camera_id)"""

CONTRACT_EXCLUSIONS = """
WITH link AS (
  SELECT camera_id, zone_id, street_id, building_id, unit_id FROM (
    SELECT *, row_number() OVER (PARTITION BY camera_id
      ORDER BY zone_id NULLS LAST, street_id NULLS LAST, building_id NULLS LAST, unit_id NULLS LAST) AS rn
    FROM geo_links WHERE camera_id IS NOT NULL) WHERE rn = 1),
x AS (
  SELECT c.camera_id, l.camera_id AS linked, b.building_id AS found, b.contract
  FROM cameras c LEFT JOIN link l ON l.camera_id = c.camera_id LEFT JOIN buildings b ON b.building_id = l.building_id)
SELECT camera_id,
       CASE WHEN linked IS NULL THEN 'no_link' WHEN found IS NULL THEN 'no_building'
            WHEN contract IS NULL THEN 'no_contract' ELSE 'other_contract' END AS reason,
       CASE WHEN found IS NULL THEN NULL ELSE contract END AS contract
FROM x WHERE linked IS NULL OR found IS NULL OR contract IS NULL OR upper(rtrim(contract, ' ')) <> 'PWD'"""

ZONE_MISMATCH_INCIDENTS = "WITH " + CAMERA_SCOPE + """
SELECT i.incident_id, i.camera_id, i.zone_id AS incident_zone_id, c.zone_id AS camera_zone_id
FROM incidents i JOIN cams c ON c.camera_id = i.camera_id
WHERE i.zone_id IS NULL OR c.zone_id IS NULL OR i.zone_id <> c.zone_id"""

INCIDENT_ENRICHMENT = """
SELECT i.incident_id, i.details, i.event_time, i.category_id, cat.code_name AS category_name, i.status_id,
       st.code_name AS status_name, i.zone_id, z.code_name AS zone_name, i.street_id, s.street_name, i.unit_id,
       u.unit_name, u.unit_info
FROM incidents i
LEFT JOIN code_lists cat ON cat.kind = 'category' AND cat.code_id = i.category_id
LEFT JOIN code_lists st ON st.kind = 'status' AND st.code_id = i.status_id
LEFT JOIN code_lists z ON z.kind = 'zone' AND z.code_id = i.zone_id
LEFT JOIN streets s ON s.street_id = i.street_id
LEFT JOIN units u ON u.unit_id = i.unit_id"""

INCIDENT_DETAILS_PAGE = "WITH e AS (" + INCIDENT_ENRICHMENT + """)
SELECT * FROM (SELECT e.*, row_number() OVER (ORDER BY incident_id DESC) AS position,
                      count(*) OVER () AS total_count FROM e) WHERE position <= 500"""

INCIDENT_STATUS_MATRIX = """
SELECT i.zone_id, i.status_id, max(z.code_name) AS zone_name, max(s.code_name) AS status_name,
       count(*) AS incidents, count(DISTINCT i.camera_id) AS cameras
FROM incidents i
LEFT JOIN code_lists z ON z.kind = 'zone' AND z.code_id = i.zone_id
LEFT JOIN code_lists s ON s.kind = 'status' AND s.code_id = i.status_id
GROUP BY i.zone_id, i.status_id"""

DAILY_INCIDENT_COUNTS = """
SELECT CAST(event_time AS DATE) AS day, category_id, count(*) AS incidents,
       count(*) FILTER (WHERE contains(lower(message), 'channel disconnect')) AS disconnects,
       count(*) FILTER (WHERE contains(lower(message), 'channel connected')) AS connects,
       count(DISTINCT camera_id) AS cameras
FROM incidents WHERE event_time IS NOT NULL GROUP BY 1, 2"""

INCIDENT_COUNTS_BY_CAMERA = """
SELECT camera_id, count(*) AS incidents, count(*) FILTER (WHERE status_id = 1) AS open,
       count(*) FILTER (WHERE status_id = 2) AS closed,
       count(*) FILTER (WHERE contains(lower(message), 'channel disconnect')) AS disconnects,
       count(*) FILTER (WHERE contains(lower(message), 'channel connected')) AS connects,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM incidents WHERE camera_id IS NOT NULL GROUP BY camera_id"""

OPEN_INCIDENT_BACKLOG = """
SELECT i.zone_id, max(z.code_name) AS zone_name, count(*) AS open_incidents,
       count(*) FILTER (WHERE i.event_time < TIMESTAMP '2024-07-01' - INTERVAL 7 DAY) AS open_over_7_days,
       min(i.event_time) AS oldest_open
FROM incidents i LEFT JOIN code_lists z ON z.kind = 'zone' AND z.code_id = i.zone_id
WHERE i.status_id = 1 AND i.event_time <= TIMESTAMP '2024-07-01'
GROUP BY i.zone_id"""

LATE_INCIDENT_WINDOWS = """
WITH p AS (
  SELECT incident_id, event_time, message,
         max(event_time) OVER (ORDER BY incident_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM incidents WHERE event_time IS NOT NULL AND incident_id IS NOT NULL)
SELECT CAST(date_trunc('month', event_time) AS DATE) AS month_start, count(*) AS late_incidents,
       count(*) FILTER (WHERE contains(lower(message), 'channel disconnect')) AS late_disconnects,
       max(floor(epoch_us(prior - event_time) / 60000000))::BIGINT AS max_delay_minutes
FROM p WHERE prior - event_time > INTERVAL 1 HOUR GROUP BY 1"""

DUPLICATE_ALARMS = """
SELECT camera_id, event_time, message, count(*) AS copies, min(incident_id) AS first_incident_id,
       list(incident_id ORDER BY incident_id) AS incident_ids
FROM incidents WHERE camera_id IS NOT NULL AND event_time IS NOT NULL AND message IS NOT NULL
GROUP BY camera_id, event_time, message HAVING count(*) >= 2"""

FLAPPING_CAMERAS_TOP = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY disconnects DESC, camera_id) AS INTEGER) AS rank, camera_id, disconnects, connects
  FROM (SELECT camera_id,
               count(*) FILTER (WHERE contains(lower(message), 'channel disconnect')) AS disconnects,
               count(*) FILTER (WHERE contains(lower(message), 'channel connected')) AS connects
        FROM incidents WHERE camera_id IS NOT NULL
          AND event_time >= TIMESTAMP '2024-03-01' AND event_time < TIMESTAMP '2024-04-01'
        GROUP BY camera_id) WHERE disconnects > 0) WHERE rank <= 20"""

RECORDER_WIDE_OUTAGES = """
WITH m AS (SELECT DISTINCT ch.nvr_id, n.nvr_alias, i.camera_id, date_trunc('minute', i.event_time) AS minute
           FROM incidents i JOIN nvr_channels ch ON ch.camera_id = i.camera_id JOIN nvrs n ON n.nvr_id = ch.nvr_id
           WHERE i.event_time IS NOT NULL AND contains(lower(i.message), 'channel disconnect'))
SELECT nvr_id, max(nvr_alias) AS nvr_alias, minute, count(DISTINCT camera_id) AS cameras
FROM m GROUP BY nvr_id, minute HAVING count(DISTINCT camera_id) >= 3"""

OUTAGE_EPISODES = """
WITH ev AS (
  SELECT DISTINCT camera_id, event_time AS t, 'd' AS kind FROM incidents
  WHERE camera_id IS NOT NULL AND event_time IS NOT NULL AND contains(lower(message), 'channel disconnect')
  UNION
  SELECT DISTINCT camera_id, event_time, 'c' FROM incidents
  WHERE camera_id IS NOT NULL AND event_time IS NOT NULL AND contains(lower(message), 'channel connected')),
d AS (
  SELECT a.camera_id, a.t,
         (SELECT min(b.t) FROM ev b WHERE b.camera_id = a.camera_id AND b.kind = 'c' AND b.t > a.t) AS c
  FROM ev a WHERE a.kind = 'd')
SELECT camera_id, t AS offline_time, c AS online_time,
       CASE WHEN c IS NOT NULL THEN date_diff('minute', date_trunc('minute', t), date_trunc('minute', c)) END::INTEGER
         AS offline_minutes
FROM d
WHERE NOT EXISTS (SELECT 1 FROM ev x WHERE x.camera_id = d.camera_id AND x.kind = 'd' AND x.t > d.t
                  AND (d.c IS NULL OR x.t < d.c))"""


ZONE_DETAILS = """
SELECT code_id AS zone_id, code_name AS zone_name,
       row_number() OVER (ORDER BY lower(code_name) NULLS FIRST, code_id) AS ordinal,
       count(*) OVER () AS total_count
FROM code_lists WHERE kind = 'zone'"""

STREET_DETAILS = """
WITH x AS (
  SELECT s.street_id, s.street_name, s.description, s.post_code, e.zone_id
  FROM streets s, LATERAL (SELECT unnest(CASE WHEN s.zone_ids IS NULL OR len(s.zone_ids) = 0
                                              THEN [NULL::BIGINT] ELSE s.zone_ids END) AS zone_id) e)
SELECT x.*, z.code_name AS zone_name,
       row_number() OVER (ORDER BY lower(x.street_name) NULLS FIRST, x.street_id, x.zone_id NULLS FIRST) AS ordinal,
       count(*) OVER () AS total_count
FROM x LEFT JOIN code_lists z ON z.kind = 'zone' AND z.code_id = x.zone_id"""

UNIT_DETAILS = """
SELECT unit_id, unit_name, unit_info,
       row_number() OVER (ORDER BY lower(unit_name) NULLS FIRST, unit_id) AS ordinal, count(*) OVER () AS total_count
FROM units"""

WAIVER_CATEGORY_LIST = "SELECT code_id AS waiver_id, code_name AS waiver_name FROM code_lists WHERE kind = 'waiver'"

FILTER_OPTIONS = """
WITH o AS (
  SELECT DISTINCT 'zone' AS kind, code_id AS id, code_name AS name FROM code_lists WHERE kind = 'zone'
  UNION SELECT DISTINCT 'street', street_id, street_name FROM streets
  UNION SELECT DISTINCT 'unit', unit_id, unit_name FROM units)
SELECT kind, id, name, row_number() OVER (PARTITION BY kind ORDER BY lower(name) NULLS FIRST, id) AS ordinal FROM o"""

LATEST_REQUESTS = """
latest AS (SELECT incident_id, arg_max(waiver_id, seq) AS new_waiver FROM waiver_changes GROUP BY incident_id)"""

APPLY_WAIVERS = "WITH " + LATEST_REQUESTS + """
SELECT i.incident_id, i.camera_id, i.event_time, i.message, i.details, i.category_id, i.status_id, i.zone_id,
       i.street_id, i.unit_id, coalesce(l.new_waiver, i.waiver_id) AS waiver_id
FROM incidents i LEFT JOIN latest l ON l.incident_id = i.incident_id"""

WAIVER_REQUEST_REJECTS = """
SELECT w.seq, w.incident_id, w.waiver_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM incidents i WHERE i.incident_id = w.incident_id) THEN 'unknown_incident'
            WHEN NOT EXISTS (SELECT 1 FROM code_lists c WHERE c.kind = 'waiver' AND c.code_id = w.waiver_id)
              THEN 'unknown_reason'
            ELSE 'superseded' END AS reason
FROM waiver_changes w
WHERE NOT EXISTS (SELECT 1 FROM incidents i WHERE i.incident_id = w.incident_id)
   OR NOT EXISTS (SELECT 1 FROM code_lists c WHERE c.kind = 'waiver' AND c.code_id = w.waiver_id)
   OR EXISTS (SELECT 1 FROM waiver_changes o WHERE o.incident_id = w.incident_id AND o.seq > w.seq)"""

WAIVER_LABELS = DEFAULT_REPORT + """
SELECT r.camera_id, r.incident_id, r.waiver_id,
       CASE WHEN r.waiver_id IS NULL THEN NULL
            ELSE coalesce(nullif((SELECT max(c.code_name) FROM code_lists c WHERE c.kind = 'waiver'
                                   AND c.code_id = r.waiver_id), ''), CAST(r.waiver_id AS VARCHAR)) END AS waiver_label
FROM report r"""

WAIVER_EFFECT_SUMMARY = DEFAULT_REPORT + """
SELECT waiver_id, count(*) AS waived_rows, count(DISTINCT incident_id) AS waived_incidents,
       count(DISTINCT camera_id) AS cameras, CAST(coalesce(sum(camera_penalty), 0) AS DECIMAL(18,2)) AS penalty_forgone
FROM report WHERE waiver_id IS NOT NULL GROUP BY waiver_id"""

AUDIT_EVENTS = """
events AS (
  SELECT a.log_id,
         coalesce((SELECT min(u.user_id) FROM users u WHERE lower(rtrim(u.username, ' ')) = lower(rtrim(a.username, ' '))), 0)
           AS user_id,
         a.username, a.action, a.event_time, '127.0.0.1' AS ip, a.action <> 'Failed' AS success
  FROM login_attempts a)"""

LOGIN_AUDIT_APPEND = "WITH " + AUDIT_EVENTS + " SELECT * FROM events"

LAST_LOGIN_UPDATE = "WITH " + AUDIT_EVENTS + """
SELECT u.user_id, u.username, u.role, u.created_at, u.updated_at,
       CASE WHEN u.last_login_at IS NULL THEN n.t WHEN n.t IS NULL THEN u.last_login_at
            ELSE greatest(u.last_login_at, n.t) END AS last_login_at
FROM users u LEFT JOIN (SELECT user_id, max(event_time) AS t FROM events WHERE action = 'Login' GROUP BY user_id) n
  ON n.user_id = u.user_id"""

USER_CONSTRAINT_CHECK = "WITH " + AUDIT_EVENTS + """
SELECT 'user' AS entity, u.user_id AS id, 'duplicate_username' AS rule FROM users u
WHERE (SELECT count(*) FROM users v WHERE lower(rtrim(v.username, ' ')) = lower(rtrim(u.username, ' '))) > 1
UNION ALL SELECT 'user', user_id, 'username_length' FROM users WHERE length(username) < 3 OR length(username) > 50
UNION ALL SELECT 'user', user_id, 'invalid_role' FROM users
  WHERE role IS NULL OR lower(rtrim(role, ' ')) NOT IN ('management', 'admin', 'user')
UNION ALL SELECT 'auth_event', log_id, 'unknown_user' FROM events e
  WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = e.user_id)"""

LOGIN_ACTIVITY_DAILY = "WITH " + AUDIT_EVENTS + """
SELECT user_id, CAST(event_time AS DATE) AS day, count(*) FILTER (WHERE action = 'Login') AS logins,
       count(*) FILTER (WHERE action = 'Failed') AS failures, count(*) FILTER (WHERE action = 'Logout') AS logouts,
       count(DISTINCT username) AS distinct_usernames
FROM events GROUP BY 1, 2"""

REPORT_PRINT_TABLE = DEFAULT_REPORT + """
SELECT coalesce(nvr_alias, '') AS nvr_alias, coalesce(camera_name, '') AS camera_name,
       coalesce(zone_name, '') AS zone_name, coalesce(street_name, '') AS street_name,
       coalesce(unit_name, '') AS unit_name, coalesce(strftime(offline_time, '%Y-%m-%d %H:%M'), '') AS offline_time,
       coalesce(strftime(online_time, '%Y-%m-%d %H:%M'), '') AS online_time,
       coalesce(CAST(offline_minutes AS VARCHAR), '0') AS offline_minutes,
       coalesce(CAST(penalty_amount AS VARCHAR), '0.00') AS penalty_amount
FROM report"""

REPORT_PAGE_BOUNDS = DEFAULT_REPORT + """
SELECT n AS total_rows, 0::BIGINT AS offset, CAST(ceil(n / 100.0) AS BIGINT) AS page_count,
       CASE WHEN n > 0 THEN 1 ELSE 0 END::BIGINT AS first_shown, least(100, n)::BIGINT AS last_shown,
       100 < n AS has_more
FROM (SELECT count(*) AS n FROM report)"""

DETAILED_REPORT_PAGE = DEFAULT_REPORT + """
SELECT * FROM (
  SELECT """ + REPORT_COLS + """,
         row_number() OVER (ORDER BY incident_id DESC NULLS LAST, incident_id NULLS LAST, camera_id NULLS LAST,
                            nvr_id NULLS LAST) AS position,
         count(*) OVER () AS total_rows
  FROM report) WHERE position <= 10000"""

def waived_report_for(start: str, end: str, as_of: str) -> str:
    """CTE prefix defining ``report`` for one window on the log with all requests merged."""
    return ("WITH " + LATEST_REQUESTS + ", incidents AS (" + APPLY_WAIVERS.replace("WITH " + LATEST_REQUESTS, "")
            + ")," + CAMERA_SCOPE + "," + outage_ctes(start, end, as_of) + "," + REPORT_ROWS)


WAIVED_REPORT = waived_report_for("2024-03-01", "2024-04-01", "2024-04-15")

WAIVE_AND_REFRESH = WAIVED_REPORT + " SELECT " + REPORT_COLS + " FROM report"


def month_outages(months: list[tuple[str, str]], as_of: str) -> str:
    """Per contracted camera and month: the month's outage price and report penalty."""
    parts = []
    for start, end in months:
        body = outage_ctes(start, end, as_of)
        parts.append(f"""(WITH {CAMERA_SCOPE}, {body}
          SELECT TIMESTAMP '{start}' AS window_start, p.camera_id, p.offline_time, p.offline_minutes,
                 p.camera_penalty,
                 (SELECT CAST(coalesce(sum(CASE WHEN i.waiver_id IS NOT NULL THEN 0 ELSE p.camera_penalty END), 0)
                          AS DECIMAL(18,2))
                  FROM (SELECT 1 FROM cams x WHERE x.camera_id = p.camera_id) q
                  LEFT JOIN nvr_channels ch ON ch.camera_id = p.camera_id
                  LEFT JOIN incidents i ON i.camera_id = p.camera_id AND i.zone_id = p.zone_id) AS report_penalty
          FROM priced p)""")
    return " UNION ALL ".join(parts)


SIX_MONTHS = [("2024-01-01", "2024-02-01"), ("2024-02-01", "2024-03-01"), ("2024-03-01", "2024-04-01"),
              ("2024-04-01", "2024-05-01"), ("2024-05-01", "2024-06-01"), ("2024-06-01", "2024-07-01")]

PENALTY_TREND_BY_MONTH = "WITH m AS (" + month_outages(SIX_MONTHS, "2024-07-15") + """)
SELECT window_start, count(offline_time) AS cameras_with_outage, count(*) FILTER (WHERE camera_penalty > 0)
         AS cameras_penalized, CAST(sum(camera_penalty) AS DECIMAL(18,2)) AS penalty_once,
       CAST(sum(report_penalty) AS DECIMAL(18,2)) AS penalty_report
FROM m GROUP BY window_start"""

REPEAT_OFFENDER_CAMERAS = "WITH m AS (" + month_outages(SIX_MONTHS, "2024-07-15") + """)
SELECT camera_id, count(*) FILTER (WHERE camera_penalty > 0)::INTEGER AS months_penalized,
       CAST(sum(camera_penalty) AS DECIMAL(18,2)) AS total_penalty, max(offline_minutes)::INTEGER AS longest_minutes
FROM m GROUP BY camera_id HAVING count(*) FILTER (WHERE camera_penalty > 0) >= 3"""


def report_for(start: str, end: str, as_of: str) -> str:
    """CTE prefix defining ``priced`` and ``report`` for one window."""
    return "WITH " + CAMERA_SCOPE + "," + outage_ctes(start, end, as_of) + "," + REPORT_ROWS


def _figures(start: str, end: str, as_of: str, label: str) -> str:
    return "(" + report_for(start, end, as_of) + f"""
SELECT '{label}' AS timeline, (SELECT count(*) FROM code_lists WHERE kind = 'zone') AS total_zones,
       (SELECT count(*) FROM streets) AS total_streets, (SELECT count(*) FROM units) AS total_units,
       (SELECT count(*) FROM incidents WHERE status_id = 1 AND event_time >= TIMESTAMP '{start}'
          AND event_time <= TIMESTAMP '{end}') AS total_open_incidents,
       (SELECT count(*) FROM incidents WHERE status_id = 2 AND event_time >= TIMESTAMP '{start}'
          AND event_time <= TIMESTAMP '{end}') AS total_closed_incidents,
       (SELECT CAST(coalesce(sum(penalty_amount), 0) AS DECIMAL(18,2)) FROM report) AS total_penalty)"""


RELATIVE_WINDOW_KPIS = " UNION ALL ".join([
    _figures("2024-04-14", "2024-04-15", "2024-04-15 10:30:00", "24h"),
    _figures("2024-04-08", "2024-04-15", "2024-04-15 10:30:00", "7d"),
    _figures("2024-03-15", "2024-04-15", "2024-04-15 10:30:00", "30d"),
])

MONTHLY_PENALTY_BACKFILL = " UNION ALL ".join(
    "(" + report_for(s, e, "2024-07-15") + f" SELECT TIMESTAMP '{s}' AS window_start, " + REPORT_COLS + " FROM report)"
    for s, e in SIX_MONTHS)

PENALTY_REPORT_REFRESH = " UNION ALL ".join(
    "(" + waived_report_for(s, e, "2024-07-15") + f"""
     SELECT TIMESTAMP '{s}' AS start_time, TIMESTAMP '{e}' AS end_time, TIMESTAMP '2024-07-15' AS built_at,
            count(*) AS row_count, CAST(coalesce(sum(penalty_amount), 0) AS DECIMAL(18,2)) AS total_penalty,
            (SELECT max(seq) FROM waiver_changes) AS waiver_seq FROM report)"""
    for s, e in SIX_MONTHS)

REPORT_ROW_VALIDATION = DEFAULT_REPORT + """
SELECT camera_id, incident_id, nvr_alias, 'missing_recorder' AS rule FROM report WHERE nvr_id IS NULL
UNION ALL SELECT camera_id, incident_id, nvr_alias, 'missing_camera' FROM report WHERE camera_id IS NULL
UNION ALL SELECT camera_id, incident_id, nvr_alias, 'missing_penalty' FROM report WHERE penalty_amount IS NULL"""

REPORT_CSV_EXPORT = DEFAULT_REPORT + """
SELECT nvr_id, nvr_alias, nvr_ip, camera_id, camera_name, zone_id, zone_name, street_id, street_name, building_id,
       building_name, unit_id, unit_name, offline_time, online_time, offline_minutes, penalty_amount FROM report"""

REPORT_DISPLAY_TABLE = DEFAULT_REPORT + """
SELECT coalesce(CAST(nvr_id AS VARCHAR), 'N/A') AS nvr_id, coalesce(nvr_alias, 'N/A') AS nvr_alias,
       coalesce(nvr_ip, 'N/A') AS nvr_ip, coalesce(CAST(camera_id AS VARCHAR), 'N/A') AS camera_id,
       coalesce(camera_name, 'N/A') AS camera_name, coalesce(CAST(zone_id AS VARCHAR), 'N/A') AS zone_id,
       coalesce(zone_name, 'N/A') AS zone_name, coalesce(CAST(street_id AS VARCHAR), 'N/A') AS street_id,
       coalesce(street_name, 'N/A') AS street_name, coalesce(CAST(building_id AS VARCHAR), 'N/A') AS building_id,
       coalesce(building_name, 'N/A') AS building_name, coalesce(CAST(unit_id AS VARCHAR), 'N/A') AS unit_id,
       coalesce(unit_name, 'N/A') AS unit_name, coalesce(CAST(incident_id AS VARCHAR), 'N/A') AS incident_id,
       coalesce(CAST(waiver_id AS VARCHAR), 'N/A') AS waiver_id,
       coalesce(strftime(offline_time, '%d %b %Y, %H:%M:%S'), 'N/A') AS offline_time,
       coalesce(strftime(online_time, '%d %b %Y, %H:%M:%S'), 'N/A') AS online_time,
       coalesce(strftime(effective_end_time, '%d %b %Y, %H:%M:%S'), 'N/A') AS effective_end_time,
       coalesce(CAST(offline_minutes AS VARCHAR), 'N/A') AS offline_minutes,
       coalesce('₹ ' || CAST(penalty_amount AS VARCHAR), 'N/A') AS penalty_amount
FROM report"""

INCIDENTS_BY_ID_LIST = "SELECT incident_id, zone_id, street_id, unit_id FROM incidents"

WAIVER_REPORT_DIFF = """
WITH before AS (""" + PENALTY_REPORT_BUILD + """),
after AS (""" + WAIVE_AND_REFRESH + """),
""" + LATEST_REQUESTS + """,
changed AS (
  SELECT i.incident_id FROM incidents i JOIN latest l ON l.incident_id = i.incident_id
  WHERE l.new_waiver IS NOT NULL AND i.waiver_id IS DISTINCT FROM l.new_waiver),
b AS (SELECT camera_id, sum(penalty_amount) AS p,
             count(*) FILTER (WHERE incident_id IN (SELECT incident_id FROM changed)) AS n FROM before GROUP BY camera_id),
a AS (SELECT camera_id, sum(penalty_amount) AS p FROM after GROUP BY camera_id)
SELECT b.camera_id, CAST(b.p AS DECIMAL(18,2)) AS penalty_before, CAST(a.p AS DECIMAL(18,2)) AS penalty_after,
       b.n AS rows_changed
FROM b JOIN a ON a.camera_id = b.camera_id WHERE a.p <> b.p"""

SOURCE_TABLE_LOAD = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS null_first FROM {t}"
    for t, c in (("incidents", "incident_id"), ("cameras", "camera_id"), ("nvrs", "nvr_id"),
                 ("nvr_channels", "camera_id"), ("geo_links", "camera_id"), ("streets", "street_id"),
                 ("buildings", "building_id"), ("units", "unit_id"), ("code_lists", "kind"),
                 ("waiver_changes", "seq"), ("users", "user_id"), ("login_attempts", "log_id")))

_KEYED = (("incidents", "incident_id"), ("cameras", "camera_id"), ("nvrs", "nvr_id"), ("streets", "street_id"),
          ("buildings", "building_id"), ("units", "unit_id"), ("waiver_changes", "seq"), ("users", "user_id"),
          ("login_attempts", "log_id"))
_REFS = (("incidents", "camera_id", "SELECT camera_id FROM cameras"),
         ("incidents", "zone_id", "SELECT code_id FROM code_lists WHERE kind = 'zone'"),
         ("incidents", "street_id", "SELECT street_id FROM streets"),
         ("incidents", "unit_id", "SELECT unit_id FROM units"),
         ("incidents", "category_id", "SELECT code_id FROM code_lists WHERE kind = 'category'"),
         ("incidents", "status_id", "SELECT code_id FROM code_lists WHERE kind = 'status'"),
         ("incidents", "waiver_id", "SELECT code_id FROM code_lists WHERE kind = 'waiver'"),
         ("nvr_channels", "camera_id", "SELECT camera_id FROM cameras"),
         ("nvr_channels", "nvr_id", "SELECT nvr_id FROM nvrs"),
         ("geo_links", "camera_id", "SELECT camera_id FROM cameras"),
         ("geo_links", "zone_id", "SELECT code_id FROM code_lists WHERE kind = 'zone'"),
         ("geo_links", "street_id", "SELECT street_id FROM streets"),
         ("geo_links", "building_id", "SELECT building_id FROM buildings"),
         ("geo_links", "unit_id", "SELECT unit_id FROM units"),
         ("waiver_changes", "incident_id", "SELECT incident_id FROM incidents"),
         ("waiver_changes", "waiver_id", "SELECT code_id FROM code_lists WHERE kind = 'waiver'"))

SOURCE_KEY_AUDIT = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'null_key' AS \"check\", count(*) FILTER (WHERE {c} IS NULL) "
     f"AS violations FROM {t}" for t, c in _KEYED]
    + [f"SELECT '{t}', '{c}', 'repeated_key', (SELECT count(*) FROM {t} x WHERE {c} IN "
       f"(SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))" for t, c in _KEYED]
    + [f"SELECT '{t}', '*', 'repeated_row', (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))"
       for t in ("nvr_channels", "geo_links")]
    + [f"SELECT '{t}', '{c}', 'dangling', (SELECT count(*) FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({q}))"
       for t, c, q in _REFS]
    + ["SELECT 'streets', 'zone_ids', 'dangling', (SELECT count(*) FROM (SELECT unnest(zone_ids) AS z FROM streets) "
       "WHERE z IS NOT NULL AND z NOT IN (SELECT code_id FROM code_lists WHERE kind = 'zone'))"])

CAMERA_MONTHLY_AVAILABILITY = "WITH ep AS (" + OUTAGE_EPISODES + """),
iv AS (SELECT camera_id, offline_time AS s, coalesce(online_time, TIMESTAMP '2024-07-01') AS e FROM ep),
months AS (SELECT * FROM (VALUES (TIMESTAMP '2024-01-01'), (TIMESTAMP '2024-02-01'), (TIMESTAMP '2024-03-01'),
                                 (TIMESTAMP '2024-04-01'), (TIMESTAMP '2024-05-01'), (TIMESTAMP '2024-06-01')) m(m)),
clip AS (
  SELECT camera_id, m, epoch_us(least(e, m + INTERVAL 1 MONTH)) - epoch_us(greatest(s, m)) AS us,
         epoch_us(m + INTERVAL 1 MONTH) - epoch_us(m) AS month_us
  FROM iv JOIN months ON s < m + INTERVAL 1 MONTH AND e > m)
SELECT camera_id, CAST(m AS DATE) AS month_start, sum(us) / 60000000.0 AS downtime_minutes,
       1 - sum(us) / max(month_us) AS availability
FROM clip WHERE us > 0 GROUP BY camera_id, m HAVING sum(us) > 0"""

INCIDENT_LOG_INGEST = """
SELECT * EXCLUDE (r) FROM (
  SELECT *, CAST(event_time AS DATE) AS event_date,
         row_number() OVER (PARTITION BY incident_id ORDER BY incident_id) AS r
  FROM incidents WHERE incident_id IS NOT NULL) WHERE r = 1"""

CAMERA_AVAILABILITY_SLA = "WITH a AS (" + CAMERA_MONTHLY_AVAILABILITY + """)
SELECT camera_id, month_start, availability,
       downtime_minutes - 0.01 * (epoch_us(CAST(month_start AS TIMESTAMP) + INTERVAL 1 MONTH)
                                  - epoch_us(CAST(month_start AS TIMESTAMP))) / 60000000.0 AS breach_minutes
FROM a WHERE availability < 0.99"""

ZONE_OUTAGE_HOURS = "WITH " + CAMERA_SCOPE + ", ep AS (" + OUTAGE_EPISODES + """),
iv AS (SELECT c.zone_id, e.camera_id, e.offline_time, epoch_us(e.offline_time) AS s,
              epoch_us(coalesce(e.online_time, TIMESTAMP '2024-07-01')) AS e
       FROM ep e JOIN cams c ON c.camera_id = e.camera_id),
pieces AS (
  SELECT zone_id, camera_id, offline_time, h,
         least(e, (h + 1) * 3600000000) - greatest(s, h * 3600000000) AS us
  FROM iv, LATERAL (SELECT unnest(generate_series(s // 3600000000, (e - 1) // 3600000000)) AS h)
  WHERE e > s)
SELECT zone_id, CAST(h % 24 AS INTEGER) AS hour_of_day, sum(us) / 60000000.0 AS outage_minutes,
       count(DISTINCT (camera_id, offline_time)) AS episodes
FROM pieces GROUP BY zone_id, h % 24"""

BY_QUERY = {
    "contracted_cameras": CONTRACTED_CAMERAS,
    "camera_recorders": CAMERA_RECORDERS,
    "message_flags": MESSAGE_FLAGS,
    "camera_outages": CAMERA_OUTAGES,
    "penalty_report_build": PENALTY_REPORT_BUILD,
    "report_fanout_factors": REPORT_FANOUT_FACTORS,
    "dashboard_kpis": DASHBOARD_KPIS,
    "penalty_by_zone": PENALTY_BY_ZONE,
    "penalty_by_recorder": PENALTY_BY_RECORDER,
    "penalty_per_camera_once": PENALTY_PER_CAMERA_ONCE,
    "zone_dashboard_grid": ZONE_DASHBOARD_GRID,
    "camera_penalty_ranking": CAMERA_PENALTY_RANKING,
    "tariff_sensitivity": TARIFF_SENSITIVITY,
    "cameras_without_recorder": CAMERAS_WITHOUT_RECORDER,
    "contract_exclusions": CONTRACT_EXCLUSIONS,
    "zone_mismatch_incidents": ZONE_MISMATCH_INCIDENTS,
    "incident_enrichment": INCIDENT_ENRICHMENT,
    "incident_details_page": INCIDENT_DETAILS_PAGE,
    "incident_status_matrix": INCIDENT_STATUS_MATRIX,
    "daily_incident_counts": DAILY_INCIDENT_COUNTS,
    "incident_counts_by_camera": INCIDENT_COUNTS_BY_CAMERA,
    "open_incident_backlog": OPEN_INCIDENT_BACKLOG,
    "late_incident_windows": LATE_INCIDENT_WINDOWS,
    "duplicate_alarms": DUPLICATE_ALARMS,
    "flapping_cameras_top": FLAPPING_CAMERAS_TOP,
    "recorder_wide_outages": RECORDER_WIDE_OUTAGES,
    "outage_episodes": OUTAGE_EPISODES,
    "zone_details": ZONE_DETAILS,
    "street_details": STREET_DETAILS,
    "unit_details": UNIT_DETAILS,
    "waiver_category_list": WAIVER_CATEGORY_LIST,
    "filter_options": FILTER_OPTIONS,
    "apply_waivers": APPLY_WAIVERS,
    "waiver_request_rejects": WAIVER_REQUEST_REJECTS,
    "waiver_labels": WAIVER_LABELS,
    "waiver_effect_summary": WAIVER_EFFECT_SUMMARY,
    "login_audit_append": LOGIN_AUDIT_APPEND,
    "last_login_update": LAST_LOGIN_UPDATE,
    "user_constraint_check": USER_CONSTRAINT_CHECK,
    "login_activity_daily": LOGIN_ACTIVITY_DAILY,
    "report_print_table": REPORT_PRINT_TABLE,
    "report_page_bounds": REPORT_PAGE_BOUNDS,
    "detailed_report_page": DETAILED_REPORT_PAGE,
    "waive_and_refresh": WAIVE_AND_REFRESH,
    "penalty_trend_by_month": PENALTY_TREND_BY_MONTH,
    "repeat_offender_cameras": REPEAT_OFFENDER_CAMERAS,
    "relative_window_kpis": RELATIVE_WINDOW_KPIS,
    "monthly_penalty_backfill": MONTHLY_PENALTY_BACKFILL,
    "penalty_report_refresh": PENALTY_REPORT_REFRESH,
    "report_row_validation": REPORT_ROW_VALIDATION,
    "report_csv_export": REPORT_CSV_EXPORT,
    "report_display_table": REPORT_DISPLAY_TABLE,
    "incidents_by_id_list": INCIDENTS_BY_ID_LIST,
    "waiver_report_diff": WAIVER_REPORT_DIFF,
    "source_table_load": SOURCE_TABLE_LOAD,
    "source_key_audit": SOURCE_KEY_AUDIT,
    "camera_monthly_availability": CAMERA_MONTHLY_AVAILABILITY,
    "incident_log_ingest": INCIDENT_LOG_INGEST,
    "camera_availability_sla": CAMERA_AVAILABILITY_SLA,
    "zone_outage_hours": ZONE_OUTAGE_HOURS,
}
