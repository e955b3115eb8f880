"""DuckDB SQL stating what the core alert jobs return, over views named after the landed tables.

Used by the tests to check the Spark jobs on small tables. Each constant is
named for the table it computes.
"""

# Stored alerts: one per sha (earliest _time, then smallest _raw), with date,
# host list and export error.
STORED_ALERTS_CTE = r"""
parsed AS (
  SELECT _raw, _time,
         json_extract_string(_raw, '$.sha') AS sha,
         CASE WHEN json_type(_raw, '$.name') = 'VARCHAR' THEN json_extract_string(_raw, '$.name') END AS name,
         CASE WHEN json_type(_raw, '$.customer') = 'VARCHAR' THEN json_extract_string(_raw, '$.customer') END AS customer,
         CASE WHEN json_type(_raw, '$.filter') = 'VARCHAR' THEN json_extract_string(_raw, '$.filter') END AS filter,
         CASE WHEN json_type(_raw, '$.dst') = 'VARCHAR' THEN json_extract_string(_raw, '$.dst') END AS dst,
         CASE WHEN json_type(_raw, '$.dst_ip') = 'VARCHAR' THEN json_extract_string(_raw, '$.dst_ip') END AS dst_ip,
         CASE WHEN json_type(_raw, '$.dest_host_uniq') = 'VARCHAR' THEN json_extract_string(_raw, '$.dest_host_uniq') END AS dest_host_uniq,
         CASE json_type(_raw, '$.timestamp')
              WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
              WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer' WHEN 'HUGEINT' THEN 'integer'
              WHEN 'NULL' THEN 'null' ELSE coalesce(lower(json_type(_raw, '$.timestamp')), 'missing') END AS timestamp_type,
         json_extract_string(_raw, '$.timestamp') AS ts_text
  FROM alert_exports
  WHERE json_valid(_raw) AND json_type(_raw) = 'OBJECT' AND json_type(_raw, '$.sha') = 'VARCHAR'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sha ORDER BY _time, _raw) AS rn FROM parsed
),
alerts AS (
  SELECT sha, name, customer, filter, timestamp_type,
         CASE WHEN timestamp_type IN ('string', 'double', 'integer')
              AND regexp_matches(ts_text, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$')
              THEN make_timestamp(CAST(trunc(TRY_CAST(trim(ts_text) AS DECIMAL(38, 12)) * 1000000) AS BIGINT)) END AS date,
         dst, dst_ip, dest_host_uniq,
         CASE WHEN dest_host_uniq IS NULL OR dest_host_uniq = 'N/A'
                   THEN CASE WHEN dst IS NULL THEN []::VARCHAR[] ELSE [dst] END
              WHEN dest_host_uniq = '' THEN []::VARCHAR[]
              ELSE list_filter(string_split(dest_host_uniq, ','), lambda p: p <> '') END AS hosts_array,
         _time AS indexed_at
  FROM ranked WHERE rn = 1
)
"""

STORED_ALERTS_SQL = "WITH " + STORED_ALERTS_CTE + r"""
SELECT sha, name, customer, filter, timestamp_type, date, dst, dst_ip, dest_host_uniq, hosts_array,
       CASE WHEN date IS NULL THEN 'export' END AS error_type,
       CASE WHEN date IS NULL AND timestamp_type IN ('missing', 'null') THEN 'timestamp not found'
            WHEN date IS NULL THEN 'timestamp not a number' END AS error_message,
       indexed_at
FROM alerts
"""

VALID_ALERTS_SQL = "WITH " + STORED_ALERTS_CTE + r"""
SELECT sha,
       (timestamp_type IN ('string', 'double') AND name IS NOT NULL AND date IS NOT NULL) AS valid,
       CASE WHEN timestamp_type NOT IN ('string', 'double') THEN 'timestamp type'
            WHEN name IS NULL THEN 'name'
            WHEN date IS NULL THEN 'date' END AS reason
FROM alerts
"""

_DOMAIN_ALERTS_CTE = STORED_ALERTS_CTE + r""",
domain_alerts AS (
  SELECT DISTINCT unnest(list_distinct(hosts_array)) AS name, sha, date, name AS alert_name, customer
  FROM (SELECT * FROM alerts WHERE timestamp_type IN ('string', 'double') AND name IS NOT NULL AND date IS NOT NULL)
)
"""

DOMAIN_ALERTS_SQL = "WITH " + _DOMAIN_ALERTS_CTE + "SELECT name, sha, date, alert_name, customer FROM domain_alerts"

DOMAIN_FRESHNESS_SQL = "WITH " + _DOMAIN_ALERTS_CTE + r""",
agg AS (SELECT name, min(date) AS first_seen, max(date) AS last_seen, count(*) AS n_alerts FROM domain_alerts GROUP BY name)
SELECT name, first_seen, last_seen, n_alerts,
       greatest(72 - floor((epoch_us(last_seen) - epoch_us(first_seen)) / 3600000000), 0)::BIGINT AS hours_left,
       greatest(10 - n_alerts, 0)::BIGINT AS alerts_left,
       CASE WHEN greatest(72 - floor((epoch_us(last_seen) - epoch_us(first_seen)) / 3600000000), 0) = 0
            THEN 'old' ELSE 'fresh' END AS age
FROM agg
"""

SCREEN_HOSTS_SQL = "WITH " + _DOMAIN_ALERTS_CTE + r"""
SELECT DISTINCT name,
       CASE WHEN regexp_full_match(name, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') THEN 'ip'
            WHEN regexp_full_match(name, '[A-Za-z0-9._-]+') AND contains(name, '.') THEN 'valid'
            ELSE 'invalid' END AS host_class
FROM domain_alerts
"""

ALERT_MONTH_SLICES_SQL = "WITH " + STORED_ALERTS_CTE + r""",
days AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01', INTERVAL 1 DAY)) AS d),
bounds AS (
  SELECT d AS b FROM days WHERE last_day(d) = CAST(d AS DATE) AND d > TIMESTAMP '2024-01-01' AND d < TIMESTAMP '2024-07-01'
  UNION SELECT TIMESTAMP '2024-01-01' UNION SELECT TIMESTAMP '2024-07-01'
),
slices AS (SELECT b AS slice_start, lead(b) OVER (ORDER BY b) AS slice_end FROM bounds)
SELECT s.slice_start, s.slice_end,
       (SELECT count(*) FROM alerts a WHERE a.date >= s.slice_start AND a.date < s.slice_end)::BIGINT AS n_alerts
FROM slices s WHERE s.slice_end IS NOT NULL
"""

# Tickets from the first fetch of each incident whose related alerts name a
# watched signature, linked to stored alerts and to known domains.
_WATCHED = [
    "blacklisted domain", "blacklisted hostname", "threatlist hostname", "known C2 hostname",
    "known Malware hostname", "Typosquat domain", "malicious executable download",
    "outbound requests (vendor malicious category, sparse single host)",
]
_WATCHED_LIST = "[" + ", ".join("'" + w + "'" for w in _WATCHED) + "]"

_LABELLED_CTE = _DOMAIN_ALERTS_CTE + r""",
elements AS (
  SELECT fetched_at, page_offset, pos, result[pos].number AS number, result[pos].sys_created_on AS sys_created_on,
         result[pos].u_json AS u_json
  FROM (SELECT fetched_at, page_offset, result, unnest(range(1, len(result) + 1)) AS pos FROM incident_pages)
),
incidents AS (
  SELECT *, row_number() OVER (PARTITION BY number ORDER BY fetched_at, page_offset, pos) AS rn
  FROM elements WHERE number IS NOT NULL
),
kept AS (
  SELECT number,
         CASE WHEN regexp_full_match(sys_created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN TRY_CAST(sys_created_on AS TIMESTAMP) END AS created_at,
         CASE WHEN json_type(u_json, '$.severity') = 'VARCHAR' THEN json_extract_string(u_json, '$.severity') END AS severity,
         CASE WHEN json_type(u_json, '$.related_alerts') = 'ARRAY'
              THEN from_json(json_extract(u_json, '$.related_alerts'), '[{"alert_name": "VARCHAR", "log_sha1": "VARCHAR"}]') END AS related
  FROM incidents WHERE rn = 1 AND json_valid(u_json) AND json_type(u_json) = 'OBJECT'
),
tickets AS (
  SELECT number AS id, created_at AS date, severity,
         list_filter(list_transform(related, lambda a: a.log_sha1), lambda s: s IS NOT NULL) AS shas
  FROM kept
  WHERE len(list_filter(related, lambda a: len(list_filter(""" + _WATCHED_LIST + r""", lambda w: contains(a.alert_name, w))) > 0)) > 0
),
valid_tickets AS (SELECT * FROM tickets WHERE date IS NOT NULL AND shas IS NOT NULL AND id IS NOT NULL AND severity IS NOT NULL),
ticket_shas AS (SELECT DISTINCT id, date, severity, unnest(list_distinct(shas)) AS sha FROM valid_tickets),
ticket_hosts AS (
  SELECT DISTINCT t.id, t.sha, unnest(list_distinct(a.hosts_array)) AS host, t.date, t.severity
  FROM ticket_shas t JOIN alerts a ON a.sha = t.sha
),
domain_tickets AS (
  SELECT host AS name, id, sha, date, severity FROM ticket_hosts WHERE host IN (SELECT name FROM domain_alerts)
)
"""

LABELLED_DOMAINS_SQL = "WITH " + _LABELLED_CTE + r""",
firsts AS (
  SELECT name, count(*) AS n_alerts, arg_min(sha, (date, sha)) AS alert_first_sha, min(date) AS alert_first_date,
         arg_min(alert_name, (date, sha)) AS alert_first_name
  FROM domain_alerts GROUP BY name
),
tfirst AS (
  SELECT name, count(DISTINCT id) AS n_tickets, arg_min(id, (date, id)) AS ticket_first_id,
         min(date) AS ticket_first_date, arg_min(severity, (date, id)) AS ticket_first_severity
  FROM domain_tickets GROUP BY name
)
SELECT f.name, f.n_alerts, f.alert_first_sha, f.alert_first_date, f.alert_first_name,
       coalesce(t.n_tickets, 0)::BIGINT AS n_tickets, (coalesce(t.n_tickets, 0) > 0)::INT AS ticket_label,
       coalesce(t.ticket_first_id, '') AS ticket_first_id, t.ticket_first_date,
       coalesce(t.ticket_first_severity, '') AS ticket_first_severity
FROM firsts f LEFT JOIN tfirst t ON t.name = f.name
"""

DOMAIN_TICKETS_SQL = "WITH " + _LABELLED_CTE + "SELECT name, id, sha, date, severity FROM domain_tickets"

TICKETS_TO_ALERTS_SQL = "WITH " + _LABELLED_CTE + "SELECT id, sha, host, date, severity FROM ticket_hosts"

DERIVE_TICKETS_SQL = "WITH " + _LABELLED_CTE + "SELECT id, date, severity, shas FROM tickets"

VALID_TICKETS_SQL = "WITH " + _LABELLED_CTE + r"""
SELECT id, (date IS NOT NULL AND shas IS NOT NULL AND id IS NOT NULL AND severity IS NOT NULL) AS valid FROM tickets
"""

DISTINCT_TICKETS_SQL = "WITH " + _LABELLED_CTE + r""",
per AS (SELECT DISTINCT name, id, date, severity FROM domain_tickets)
SELECT name, id, date, severity, (count(*) OVER (PARTITION BY name))::BIGINT AS n_tickets FROM per
"""

SOC_ALERT_OVERVIEW_SQL = "WITH " + _LABELLED_CTE + r""",
labels AS (SELECT DISTINCT name FROM domain_tickets),
pairs AS (
  SELECT DISTINCT soc, customer FROM (SELECT soc, unnest(customers) AS customer FROM socs WHERE soc IS NOT NULL)
  WHERE customer IS NOT NULL
),
valid AS (SELECT * FROM alerts WHERE timestamp_type IN ('string', 'double') AND name IS NOT NULL AND date IS NOT NULL)
SELECT p.soc, p.customer,
       (SELECT count(*) FROM valid v WHERE v.customer = p.customer)::BIGINT AS n_alerts,
       (SELECT count(DISTINCT d.name) FROM domain_alerts d WHERE d.customer = p.customer)::BIGINT AS n_domains,
       (SELECT count(DISTINCT d.name) FROM domain_alerts d WHERE d.customer = p.customer
          AND d.name IN (SELECT name FROM labels))::BIGINT AS n_ticketed
FROM pairs p
"""

TICKET_AGREEMENT_SQL = "WITH " + _LABELLED_CTE + r""",
per AS (SELECT DISTINCT name, id, severity FROM domain_tickets),
pairs AS (
  SELECT a.severity AS one, b.severity AS other FROM per a JOIN per b ON a.name = b.name AND a.id < b.id
)
SELECT *, CASE WHEN n_pairs > 0 THEN n_agreeing / n_pairs END AS agreement
FROM (
  SELECT severity, count(DISTINCT id)::BIGINT AS n_tickets,
         (SELECT count(*) FROM pairs WHERE one = severity OR other = severity)::BIGINT AS n_pairs,
         (SELECT count(*) FROM pairs WHERE one = severity AND other = severity)::BIGINT AS n_agreeing
  FROM per GROUP BY severity
)
"""

SIGNATURE_YIELD_SQL = "WITH " + _LABELLED_CTE + r""",
listed AS (
  SELECT unnest(shas) AS sha, date FROM tickets WHERE date IS NOT NULL AND shas IS NOT NULL AND id IS NOT NULL AND severity IS NOT NULL
),
waits AS (
  SELECT a.sha, a.name, count(l.date) > 0 AS ticketed, (epoch_us(min(l.date)) - epoch_us(a.date)) / 3600000000 AS hours
  FROM (SELECT * FROM alerts WHERE timestamp_type IN ('string', 'double') AND name IS NOT NULL AND date IS NOT NULL) a
  LEFT JOIN listed l ON l.sha = a.sha GROUP BY a.sha, a.name, a.date
)
SELECT name AS signature, count(*)::BIGINT AS n_alerts,
       (SELECT count(DISTINCT d.name) FROM domain_alerts d WHERE d.alert_name = w.name)::BIGINT AS n_domains,
       (count(*) FILTER (ticketed))::BIGINT AS n_ticketed, (count(*) FILTER (ticketed)) / count(*) AS ticket_share,
       median(hours) FILTER (ticketed) AS median_hours
FROM waits w GROUP BY name
"""

INDICATOR_SIGHTINGS_SQL = "WITH " + STORED_ALERTS_CTE + r""",
feed AS (
  SELECT identifier_type, translate(identifier, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS indicator,
         list_filter(string_split(description, '<br>'), lambda x: starts_with(x, 'Event Published:'))[-1] AS field
  FROM blocklist_feed WHERE identifier_type IN ('DOMAINNAME', 'IPV4')
),
indicators AS (
  SELECT identifier_type, indicator,
         min(CASE WHEN regexp_full_match(trim(string_split(field, ':')[-1]), '\d{4}-\d{2}-\d{2}')
                  THEN try_strptime(trim(string_split(field, ':')[-1]), '%Y-%m-%d') END) AS published
  FROM feed GROUP BY ALL
),
hosts AS (
  SELECT sha, date, translate(dst_ip, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address,
         list_transform(list_concat([dst], coalesce(hosts_array, [])),
                        lambda x: translate(x, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS names
  FROM alerts
)
SELECT i.identifier_type, i.indicator, i.published, count(h.sha)::BIGINT AS n_alerts,
       (count(*) FILTER (h.date < i.published))::BIGINT AS n_before, min(h.date) AS first_seen, max(h.date) AS last_seen
FROM indicators i LEFT JOIN hosts h ON
  (i.identifier_type = 'DOMAINNAME' AND len(list_filter(h.names, lambda x: x = i.indicator OR ends_with(x, '.' || i.indicator))) > 0)
  OR (i.identifier_type = 'IPV4' AND (h.address = i.indicator OR list_contains(h.names, i.indicator)))
GROUP BY ALL
"""

ORACLE_SQL = {
    "ticket_agreement": TICKET_AGREEMENT_SQL,
    "signature_yield": SIGNATURE_YIELD_SQL,
    "indicator_sightings": INDICATOR_SIGHTINGS_SQL,
    "tickets_to_alerts": TICKETS_TO_ALERTS_SQL,
    "derive_tickets": DERIVE_TICKETS_SQL,
    "valid_tickets": VALID_TICKETS_SQL,
    "distinct_tickets": DISTINCT_TICKETS_SQL,
    "soc_alert_overview": SOC_ALERT_OVERVIEW_SQL,
    "labelled_domains": LABELLED_DOMAINS_SQL,
    "build_domain_tickets": DOMAIN_TICKETS_SQL,
    "load_alert_exports": STORED_ALERTS_SQL,
    "valid_alerts": VALID_ALERTS_SQL,
    "build_domain_alerts": DOMAIN_ALERTS_SQL,
    "domain_freshness": DOMAIN_FRESHNESS_SQL,
    "screen_hosts": SCREEN_HOSTS_SQL,
    "alert_month_slices": ALERT_MONTH_SLICES_SQL,
    "soc_directory": "SELECT soc, customers FROM socs",
}
