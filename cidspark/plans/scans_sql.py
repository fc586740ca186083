"""Reference SQL (DuckDB dialect) for jobs over plain report files.

Each constant states, over the landing tables registered as views under their
own names, what one job of :mod:`cidspark.plans` returns when its input is
plain files only.  The tests run the SQL with DuckDB and compare it with the
Spark job.  The field split uses the same rule as the engine: commas outside
double quotes separate, quotes stay, trailing empty fields are dropped.
Report values are looked up by column name in each row's own header, the
way reports align differing column lists.
"""

# Lines split into fields, with quote balance and tag, shared by the others.
_SPLIT = r"""
split_lines AS (
    SELECT file_path, line_no, value,
           regexp_extract_all(regexp_replace(value, ',+$', '') || ',',
                              '((?:[^,"]|"[^"]*")*),', 1) AS f
    FROM report_lines
    WHERE value <> ''
      AND (length(value) - length(replace(value, '"', ''))) % 2 = 0
)"""

SPLIT_FIELDS_SQL = f"""
WITH {_SPLIT}
SELECT file_path, line_no, f AS fields FROM split_lines
"""

FILE_HEADERS_SQL = f"""
WITH {_SPLIT}
SELECT file_path AS original_filename,
       coalesce(f[2], '') AS system, coalesce(f[3], '') AS report_id,
       coalesce(f[4], '') AS report_from, coalesce(f[5], '') AS report_to,
       f[6] AS publish_date, f[7] AS publish_time,
       coalesce(f[8], '') AS id1, coalesce(f[9], '') AS id2, coalesce(f[10], '') AS id3
FROM split_lines
WHERE line_no = 1 AND value LIKE 'C,%' AND coalesce(f[2], '') <> '"END OF REPORT"'
"""

REPORT_HEADERS_SQL = f"""
WITH {_SPLIT}
SELECT file_path, line_no, f[2] AS report_type, f[3] AS report_subtype,
       CASE WHEN regexp_matches(f[4], '^[+-]?[0-9]{{1,10}}$') THEN TRY_CAST(f[4] AS INTEGER) END AS report_version,
       f[5:] AS column_headers
FROM split_lines WHERE value LIKE 'I,%'
"""

DATA_RECORDS_SQL = f"""
WITH {_SPLIT}
SELECT file_path, line_no, f[2] AS report_type, f[3] AS report_subtype,
       CASE WHEN regexp_matches(f[4], '^[+-]?[0-9]{{1,10}}$') THEN TRY_CAST(f[4] AS INTEGER) END AS report_version,
       f[5:] AS datarow
FROM split_lines WHERE value LIKE 'D,%'
"""

SCAN_CSV_SQL = f"""
WITH {_SPLIT},
tagged AS (
    SELECT *, split_part(value, ',', 1) AS tag,
           f[2] AS rt, f[3] AS rs,
           CASE WHEN regexp_matches(f[4], '^[+-]?[0-9]{{1,10}}$') THEN TRY_CAST(f[4] AS INTEGER) END AS rv
    FROM split_lines
),
hdr AS (
    SELECT file_path,
           coalesce(f[2], '') AS system, coalesce(f[3], '') AS report_id,
           coalesce(f[4], '') AS report_from, coalesce(f[5], '') AS report_to,
           CASE WHEN regexp_matches(f[6] || ' ' || f[7],
                                    '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
                THEN try_strptime(f[6] || ' ' || f[7], '%Y/%m/%d %H:%M:%S') END AS publish_datetime,
           coalesce(f[8], '') AS id1, coalesce(f[9], '') AS id2, coalesce(f[10], '') AS id3
    FROM tagged
    WHERE line_no = 1 AND tag = 'C' AND coalesce(f[2], '') <> '"END OF REPORT"'
),
sec AS (
    SELECT file_path, line_no AS i_line, rt, rs, rv, f[5:] AS column_headers,
           lead(line_no) OVER (PARTITION BY file_path, rt, rs, rv ORDER BY line_no) AS next_i
    FROM tagged WHERE tag = 'I'
)
SELECT d.file_path AS original_filename, h.system, h.report_id, h.report_from, h.report_to,
       h.publish_datetime, h.id1, h.id2, h.id3,
       d.rt AS report_type, d.rs AS report_subtype, d.rv AS report_version,
       s.column_headers, d.f[5:] AS datarow
FROM tagged d
JOIN sec s ON d.file_path = s.file_path AND d.rt = s.rt AND d.rs = s.rs AND d.rv = s.rv
          AND d.line_no > s.i_line AND (s.next_i IS NULL OR d.line_no < s.next_i)
LEFT JOIN hdr h ON h.file_path = d.file_path
WHERE d.tag = 'D'
"""

FOOTER_COUNTS_SQL = r"""
WITH marked AS (
    SELECT file_path, line_no, value,
           regexp_extract_all(regexp_replace(value, ',+$', '') || ',',
                              '((?:[^,"]|"[^"]*")*),', 1)[2] = '"END OF REPORT"' AS is_footer
    FROM report_lines
),
stats AS (
    SELECT file_path,
           arg_max(CASE WHEN regexp_matches(split_part(value, ',', -1), '^[+-]?[0-9]{1,19}$')
                        THEN TRY_CAST(split_part(value, ',', -1) AS BIGINT) END,
                   line_no) FILTER (WHERE is_footer) AS declared_lines,
           count(*) AS actual_lines,
           count(*) FILTER (WHERE value LIKE 'D,%') AS n_data_lines
    FROM marked GROUP BY file_path
)
SELECT file_path AS original_filename, declared_lines, actual_lines, n_data_lines,
       actual_lines - declared_lines AS difference
FROM stats
"""

SCAN_GLOB_SQL = SCAN_CSV_SQL.replace(
    "WHERE d.tag = 'D'",
    "WHERE d.tag = 'D' AND d.file_path IN (SELECT path FROM landing_files "
    "WHERE NOT is_dir AND regexp_matches(path, '^/landing/market/dispatch/2024/[^/]*/[^/]*\\.CSV$'))",
)
SCAN_GLOB_SQL = f"SELECT original_filename, count(*) AS n_rows FROM ({SCAN_GLOB_SQL}) GROUP BY 1"

PUBLISH_TIMESTAMP_SQL = f"""
WITH {_SPLIT}
SELECT file_path AS original_filename, f[6] AS publish_date, f[7] AS publish_time,
       CASE WHEN regexp_matches(f[6] || ' ' || f[7],
                                '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
            THEN try_strptime(f[6] || ' ' || f[7], '%Y/%m/%d %H:%M:%S') END AS publish_datetime
FROM split_lines
WHERE line_no = 1 AND value LIKE 'C,%' AND coalesce(f[2], '') <> '"END OF REPORT"'
"""

LATEST_INTERVAL_REVISION_SQL = f"""
WITH {_SPLIT},
hdr AS (
    SELECT file_path, f[3] AS report_id, coalesce(f[8], '') AS id1,
           CASE WHEN regexp_matches(f[6] || ' ' || f[7],
                                    '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
                THEN try_strptime(f[6] || ' ' || f[7], '%Y/%m/%d %H:%M:%S') END AS publish_datetime
    FROM split_lines
    WHERE line_no = 1 AND value LIKE 'C,%' AND coalesce(f[2], '') <> '"END OF REPORT"'
)
SELECT report_id, publish_datetime,
       min(file_path) FILTER (WHERE id1 = top) AS chosen_file,
       count(*) AS n_files, count(DISTINCT id1) AS n_distinct_ids
FROM (SELECT *, max(id1) OVER (PARTITION BY report_id, publish_datetime) AS top FROM hdr)
WHERE publish_datetime IS NOT NULL
GROUP BY report_id, publish_datetime
"""

LANDING_LISTING_AUDIT_SQL = r"""
WITH named AS (
    SELECT path, length, is_dir, regexp_extract(path, '[^/]*$') AS name FROM landing_files
)
SELECT path,
       CASE
         WHEN is_dir THEN 'directory'
         WHEN name LIKE '\_%' ESCAPE '\' OR name LIKE '.%' THEN 'hidden'
         WHEN name LIKE '%.tmp' THEN 'partial'
         WHEN length = 0 THEN 'empty'
         WHEN name LIKE '%.zip' THEN 'zip'
         WHEN lower(name) LIKE '%.zip' THEN 'zip_wrong_case'
         WHEN name LIKE '%.CSV' THEN 'report'
         WHEN lower(name) LIKE '%.csv' THEN 'report_other_case'
         ELSE 'other'
       END AS kind,
       path IN (SELECT file_path FROM report_lines) AS has_lines
FROM named
"""

QUARANTINE_BAD_LINES_SQL = f"""
WITH {_SPLIT},
marked AS (
    SELECT l.file_path, l.line_no, l.value,
           CASE
             WHEN l.value = '' THEN 'blank'
             WHEN (length(l.value) - length(replace(l.value, '"', ''))) % 2 = 1 THEN 'unbalanced_quote'
             WHEN split_part(l.value, ',', 1) NOT IN ('C', 'I', 'D') THEN 'unknown_tag'
             WHEN split_part(l.value, ',', 1) = 'C' AND l.line_no <> 1
                  AND coalesce(s.f[2], '') <> '"END OF REPORT"' THEN 'comment'
           END AS reason
    FROM report_lines l LEFT JOIN split_lines s USING (file_path, line_no)
),
opened AS (
    SELECT file_path, line_no, f[2] AS rt, f[3] AS rs,
           CASE WHEN regexp_matches(f[4], '^[+-]?[0-9]{{1,10}}$') THEN TRY_CAST(f[4] AS INTEGER) END AS rv
    FROM split_lines WHERE split_part(value, ',', 1) = 'I'
),
data AS (
    SELECT file_path, line_no, value, f[2] AS rt, f[3] AS rs,
           CASE WHEN regexp_matches(f[4], '^[+-]?[0-9]{{1,10}}$') THEN TRY_CAST(f[4] AS INTEGER) END AS rv
    FROM split_lines WHERE split_part(value, ',', 1) = 'D'
)
SELECT file_path, line_no, reason, value FROM marked WHERE reason IS NOT NULL
UNION ALL
SELECT d.file_path, d.line_no, 'orphan', d.value FROM data d
WHERE NOT EXISTS (
    SELECT 1 FROM opened o
    WHERE o.file_path = d.file_path AND o.rt = d.rt AND o.rs = d.rs AND o.rv = d.rv AND o.line_no < d.line_no
)
"""

# Decoded plain rows with their line numbers (the scan plus line_no).
_SCAN_ROWS = SCAN_CSV_SQL.replace("s.column_headers, d.f[5:] AS datarow", "s.column_headers, d.f[5:] AS datarow, d.line_no")

# Current DISPATCH PRICE 4 rows: per primary key, the row of the latest
# published file, then the greatest first id, then the latest line.
UPSERT_CURRENT_PRICE_SQL = f"""
WITH scanned AS ({_SCAN_ROWS}),
p AS (
    -- Each value is taken by its column name in the row's own header.
    SELECT datarow[list_position(column_headers, 'SETTLEMENTDATE')] AS SETTLEMENTDATE,
           datarow[list_position(column_headers, 'RUNNO')] AS RUNNO,
           datarow[list_position(column_headers, 'REGIONID')] AS REGIONID,
           datarow[list_position(column_headers, 'DISPATCHINTERVAL')] AS DISPATCHINTERVAL,
           datarow[list_position(column_headers, 'INTERVENTION')] AS INTERVENTION,
           datarow[list_position(column_headers, 'RRP')] AS RRP,
           datarow[list_position(column_headers, 'EEP')] AS EEP,
           datarow[list_position(column_headers, 'ROP')] AS ROP,
           datarow[list_position(column_headers, 'APCFLAG')] AS APCFLAG,
           datarow[list_position(column_headers, 'MARKETSUSPENDEDFLAG')] AS MARKETSUSPENDEDFLAG,
           datarow[list_position(column_headers, 'LASTCHANGED')] AS LASTCHANGED,
           datarow[list_position(column_headers, 'PRICE_STATUS')] AS PRICE_STATUS,
           publish_datetime, id1, line_no, original_filename
    FROM scanned
    WHERE report_type = 'DISPATCH' AND report_subtype = 'PRICE' AND report_version = 4
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY SETTLEMENTDATE, RUNNO, REGIONID, INTERVENTION
        ORDER BY publish_datetime DESC NULLS LAST, id1 DESC, line_no DESC, original_filename DESC) AS rn
    FROM p
    WHERE SETTLEMENTDATE IS NOT NULL AND RUNNO IS NOT NULL AND REGIONID IS NOT NULL AND INTERVENTION IS NOT NULL
)
SELECT SETTLEMENTDATE, RUNNO, REGIONID, DISPATCHINTERVAL, INTERVENTION, RRP, EEP, ROP, APCFLAG,
       MARKETSUSPENDEDFLAG, LASTCHANGED, PRICE_STATUS
FROM ranked WHERE rn = 1
"""

# Unquote and trim as the typed columns do.
_CLEAN = "trim(regexp_replace(trim({c}), '^\"(.*)\"$', '\\1', 's'))"

REGION_PRICE_DAILY_SQL = f"""
WITH cur AS ({UPSERT_CURRENT_PRICE_SQL}),
typed AS (
    SELECT replace({_CLEAN.format(c="REGIONID")}, '""', '"') AS regionid,
           try_strptime(CASE WHEN regexp_matches({_CLEAN.format(c="SETTLEMENTDATE")},
                        '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
                        THEN {_CLEAN.format(c="SETTLEMENTDATE")} END, '%Y/%m/%d %H:%M:%S') AS ts,
           CASE WHEN regexp_matches({_CLEAN.format(c="RRP")}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST({_CLEAN.format(c="RRP")} AS DOUBLE) END AS rrp
    FROM cur
)
SELECT regionid, CAST(ts AS DATE) AS day, count(*) AS n_intervals, avg(rrp) AS avg_rrp,
       min(rrp) AS min_rrp, max(rrp) AS max_rrp
FROM typed WHERE ts IS NOT NULL AND rrp IS NOT NULL
GROUP BY 1, 2
"""


def _current_rows_sql(key: tuple[str, str, int], names: list[str], pk: list[str]) -> str:
    """Current rows of a plain-file report: values by column name, latest file first."""
    cols = ",\n           ".join(f"datarow[list_position(column_headers, '{n}')] AS {n}" for n in names)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in pk)
    return f"""
WITH scanned AS ({_SCAN_ROWS}),
r AS (
    SELECT {cols},
           publish_datetime, id1, line_no, original_filename
    FROM scanned
    WHERE report_type = '{key[0]}' AND report_subtype = '{key[1]}' AND report_version = {key[2]}
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY {", ".join(pk)}
        ORDER BY publish_datetime DESC NULLS LAST, id1 DESC, line_no DESC, original_filename DESC) AS rn
    FROM r WHERE {not_null}
)
SELECT {", ".join(names)} FROM ranked WHERE rn = 1
"""


def _ts(c: str) -> str:
    cleaned = _CLEAN.format(c=c)
    return (
        f"try_strptime(CASE WHEN regexp_matches({cleaned}, "
        f"'^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
        f"THEN {cleaned} END, '%Y/%m/%d %H:%M:%S')"
    )


def _num(c: str) -> str:
    cleaned = _CLEAN.format(c=c)
    return (
        f"CASE WHEN regexp_matches({cleaned}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
        f"THEN TRY_CAST({cleaned} AS DOUBLE) END"
    )


def _text(c: str) -> str:
    return f"nullif(replace({_CLEAN.format(c=c)}, '\"\"', '\"'), '')"


# Energy per unit and day from current DISPATCH UNIT_SOLUTION 3 rows.
UNIT_ENERGY_DAILY_SQL = f"""
WITH cur AS ({_current_rows_sql(
    ("DISPATCH", "UNIT_SOLUTION", 3),
    ["SETTLEMENTDATE", "RUNNO", "DUID", "INTERVENTION", "TOTALCLEARED"],
    ["SETTLEMENTDATE", "RUNNO", "DUID", "INTERVENTION"],
)}),
typed AS (
    SELECT {_text("DUID")} AS duid, {_ts("SETTLEMENTDATE")} AS ts, {_num("TOTALCLEARED")} AS mw FROM cur
)
SELECT duid, CAST(ts AS DATE) AS day, sum(mw * 5 / 60) AS energy_mwh, count(*) AS n_intervals,
       max(mw) AS max_mw
FROM typed WHERE ts IS NOT NULL
GROUP BY 1, 2 HAVING count(mw) > 0
"""

# Binding counts and marginal values per constraint and month.
BINDING_CONSTRAINT_COUNTS_SQL = f"""
WITH cur AS ({_current_rows_sql(
    ("DISPATCH", "CONSTRAINT", 5),
    ["SETTLEMENTDATE", "RUNNO", "CONSTRAINTID", "INTERVENTION", "MARGINALVALUE"],
    ["SETTLEMENTDATE", "RUNNO", "CONSTRAINTID", "INTERVENTION"],
)}),
typed AS (
    SELECT {_text("CONSTRAINTID")} AS constraintid, {_ts("SETTLEMENTDATE")} AS ts,
           {_num("MARGINALVALUE")} AS mv FROM cur
)
SELECT constraintid, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS n_intervals,
       count(*) FILTER (WHERE mv IS NOT NULL AND mv <> 0) AS n_binding,
       coalesce(sum(mv) FILTER (WHERE mv IS NOT NULL AND mv <> 0), 0) AS sum_marginal
FROM typed WHERE ts IS NOT NULL
GROUP BY 1, 2
"""

# Current dispatch prices, typed: region, settlement time and price.
_PRICES = f"""
cur AS ({UPSERT_CURRENT_PRICE_SQL}),
prices AS (
    SELECT {_text("REGIONID")} AS regionid, {_ts("SETTLEMENTDATE")} AS ts, {_num("RRP")} AS rrp FROM cur
)"""

PRICE_SPIKE_INTERVALS_SQL = f"""
WITH {_PRICES}
SELECT regionid, ts AS settlementdate, rrp, CASE WHEN rrp < 0 THEN 'negative' ELSE 'spike' END AS kind
FROM prices WHERE rrp < 0 OR rrp >= 5000
"""

REGION_PRICE_PIVOT_SQL = f"""
WITH {_PRICES}
SELECT ts AS settlementdate,
       max(rrp) FILTER (WHERE regionid = 'NTH1') AS NTH1,
       max(rrp) FILTER (WHERE regionid = 'STH1') AS STH1,
       max(rrp) FILTER (WHERE regionid = 'EST1') AS EST1,
       max(rrp) FILTER (WHERE regionid = 'WST1') AS WST1,
       max(rrp) FILTER (WHERE regionid = 'CTR1') AS CTR1,
       CAST(count(DISTINCT regionid) AS INTEGER) AS n_regions
FROM prices WHERE ts IS NOT NULL AND rrp IS NOT NULL
GROUP BY ts
"""

INTERVAL_PRICE_SPREAD_SQL = f"""
WITH {_PRICES},
ok AS (SELECT * FROM prices WHERE ts IS NOT NULL AND rrp IS NOT NULL)
SELECT ts AS settlementdate, max(rrp) AS max_rrp, min(rrp) AS min_rrp, max(rrp) - min(rrp) AS spread,
       arg_min(regionid, (-rrp, regionid)) AS dearest_region,
       arg_min(regionid, (rrp, regionid)) AS cheapest_region
FROM ok GROUP BY ts HAVING count(DISTINCT regionid) >= 2
"""

ROLLING_PRICE_AVERAGE_SQL = f"""
WITH {_PRICES},
ok AS (SELECT * FROM prices WHERE ts IS NOT NULL AND rrp IS NOT NULL)
SELECT regionid, ts AS settlementdate, rrp,
       avg(rrp) OVER w AS avg_24h, count(*) OVER w AS n_24h
FROM ok
WINDOW w AS (PARTITION BY regionid ORDER BY ts
             RANGE BETWEEN INTERVAL 86399999999 MICROSECONDS PRECEDING AND CURRENT ROW)
"""

INTERCONNECTOR_FLOW_DAILY_SQL = f"""
WITH cur AS ({_current_rows_sql(
    ("DISPATCH", "INTERCONNECTORRES", 3),
    ["SETTLEMENTDATE", "RUNNO", "INTERCONNECTORID", "INTERVENTION", "MWFLOW", "MWLOSSES", "MARGINALVALUE"],
    ["SETTLEMENTDATE", "RUNNO", "INTERCONNECTORID", "INTERVENTION"],
)}),
typed AS (
    SELECT {_text("INTERCONNECTORID")} AS interconnectorid, {_ts("SETTLEMENTDATE")} AS ts,
           {_num("MWFLOW")} AS flow, {_num("MWLOSSES")} AS losses, {_num("MARGINALVALUE")} AS mv
    FROM cur
)
SELECT interconnectorid, CAST(ts AS DATE) AS day, count(*) AS n_intervals, avg(flow) AS avg_mwflow,
       sum(losses * 5 / 60) AS loss_mwh, count(*) FILTER (WHERE mv IS NOT NULL AND mv <> 0) AS n_binding
FROM typed WHERE ts IS NOT NULL
GROUP BY 1, 2
"""

TOP_CONSTRAINTS_MONTHLY_SQL = f"""
WITH counts AS ({BINDING_CONSTRAINT_COUNTS_SQL}),
ranked AS (
    SELECT month, constraintid, n_binding, sum_marginal,
           row_number() OVER (PARTITION BY month ORDER BY n_binding DESC, sum_marginal ASC, constraintid ASC) AS rank
    FROM counts WHERE n_binding > 0
)
SELECT month, CAST(rank AS INTEGER) AS rank, constraintid, n_binding, sum_marginal FROM ranked WHERE rank <= 5
"""

NOTICE_TYPE_COUNTS_SQL = f"""
WITH scanned AS ({_SCAN_ROWS}),
n AS (
    SELECT TRY_CAST(CASE WHEN regexp_matches({_CLEAN.format(c="datarow[list_position(column_headers, 'NOTICEID')]")},
                                            '^[+-]?[0-9]{{1,19}}$')
                         THEN {_CLEAN.format(c="datarow[list_position(column_headers, 'NOTICEID')]")} END AS BIGINT)
               AS noticeid,
           upper({_text("datarow[list_position(column_headers, 'TYPEID')]")}) AS typeid,
           {_ts("datarow[list_position(column_headers, 'EFFECTIVEDATE')]")} AS eff,
           publish_datetime, id1, line_no, original_filename
    FROM scanned
    WHERE report_type = 'MARKET_NOTICE' AND report_subtype = 'NOTICE' AND report_version = 2
),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY noticeid
        ORDER BY publish_datetime DESC NULLS LAST, id1 DESC, line_no DESC, original_filename DESC) AS rn
    FROM n WHERE noticeid IS NOT NULL
)
SELECT typeid, CAST(date_trunc('month', eff) AS DATE) AS month, count(*) AS n_notices
FROM latest WHERE rn = 1 AND eff IS NOT NULL
GROUP BY 1, 2
"""

DISPATCH_COMPLETENESS_SQL = f"""
WITH {_SPLIT},
hdr AS (
    SELECT file_path, coalesce(f[8], '') AS id1,
           CASE WHEN regexp_matches(f[6] || ' ' || f[7],
                                    '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
                THEN try_strptime(f[6] || ' ' || f[7], '%Y/%m/%d %H:%M:%S') END AS ts
    FROM split_lines
    WHERE line_no = 1 AND value LIKE 'C,%' AND coalesce(f[2], '') <> '"END OF REPORT"'
      AND coalesce(f[3], '') = 'DISPATCHIS'
),
f AS (SELECT *, CAST(ts AS DATE) AS day FROM hdr WHERE ts IS NOT NULL AND year(ts) = 2024),
per_interval AS (SELECT day, ts, count(DISTINCT id1) AS ids FROM f GROUP BY 1, 2),
per_day AS (
    SELECT day, count(*) AS n_covered, count(*) FILTER (WHERE ids > 1) AS n_reissued FROM per_interval GROUP BY 1
),
files_day AS (SELECT day, count(*) AS n_files FROM f GROUP BY 1),
days AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM f
)
SELECT d.day, coalesce(p.n_covered, 0) AS n_covered, 288 - coalesce(p.n_covered, 0) AS n_missing,
       coalesce(x.n_files, 0) AS n_files, coalesce(p.n_reissued, 0) AS n_reissued
FROM days d LEFT JOIN per_day p USING (day) LEFT JOIN files_day x USING (day)
"""

_REGIONSUM_PK = ["SETTLEMENTDATE", "RUNNO", "REGIONID", "INTERVENTION"]

# Daily peak demand: current REGIONSUM rows of versions 4 and 5, version 5
# winning where both hold a primary key.
REGIONAL_PEAK_DEMAND_SQL = f"""
WITH v4 AS ({_current_rows_sql(("DISPATCH", "REGIONSUM", 4), [*_REGIONSUM_PK, "TOTALDEMAND"], _REGIONSUM_PK)}),
v5 AS ({_current_rows_sql(("DISPATCH", "REGIONSUM", 5), [*_REGIONSUM_PK, "TOTALDEMAND"], _REGIONSUM_PK)}),
both_versions AS (
    SELECT * FROM v5
    UNION ALL
    SELECT * FROM v4 WHERE NOT EXISTS (
        SELECT 1 FROM v5 WHERE v5.SETTLEMENTDATE = v4.SETTLEMENTDATE AND v5.RUNNO = v4.RUNNO
          AND v5.REGIONID = v4.REGIONID AND v5.INTERVENTION = v4.INTERVENTION)
),
typed AS (
    SELECT {_text("REGIONID")} AS regionid, {_ts("SETTLEMENTDATE")} AS ts, {_num("TOTALDEMAND")} AS demand
    FROM both_versions
)
SELECT regionid, CAST(ts AS DATE) AS day, max(demand) AS peak_mw,
       arg_min(ts, (-demand, ts)) FILTER (WHERE demand IS NOT NULL) AS peak_at, count(*) AS n_intervals
FROM typed WHERE ts IS NOT NULL
GROUP BY 1, 2
"""

_TRADING_PK = ["SETTLEMENTDATE", "RUNNO", "REGIONID", "PERIODID"]

TRADING_PRICE_MERGED_SQL = f"""
WITH v2 AS ({_current_rows_sql(("TRADING", "PRICE", 2), [*_TRADING_PK, "RRP", "EEP", "INVALIDFLAG"], _TRADING_PK)}),
v3 AS ({_current_rows_sql(("TRADING", "PRICE", 3), [*_TRADING_PK, "RRP", "EEP", "INVALIDFLAG", "PRICE_STATUS"], _TRADING_PK)}),
t2 AS (
    SELECT {_ts("SETTLEMENTDATE")} AS settlementdate,
           TRY_CAST(CASE WHEN regexp_matches({_CLEAN.format(c="RUNNO")}, '^[+-]?[0-9]{{1,19}}$') THEN {_CLEAN.format(c="RUNNO")} END AS BIGINT) AS runno,
           {_text("REGIONID")} AS regionid,
           TRY_CAST(CASE WHEN regexp_matches({_CLEAN.format(c="PERIODID")}, '^[+-]?[0-9]{{1,19}}$') THEN {_CLEAN.format(c="PERIODID")} END AS BIGINT) AS periodid,
           2 AS source_version, {_num("RRP")} AS rrp, {_num("EEP")} AS eep, {_text("INVALIDFLAG")} AS invalidflag,
           CAST(NULL AS VARCHAR) AS price_status
    FROM v2
),
t3 AS (
    SELECT {_ts("SETTLEMENTDATE")} AS settlementdate,
           TRY_CAST(CASE WHEN regexp_matches({_CLEAN.format(c="RUNNO")}, '^[+-]?[0-9]{{1,19}}$') THEN {_CLEAN.format(c="RUNNO")} END AS BIGINT) AS runno,
           {_text("REGIONID")} AS regionid,
           TRY_CAST(CASE WHEN regexp_matches({_CLEAN.format(c="PERIODID")}, '^[+-]?[0-9]{{1,19}}$') THEN {_CLEAN.format(c="PERIODID")} END AS BIGINT) AS periodid,
           3 AS source_version, {_num("RRP")} AS rrp, {_num("EEP")} AS eep, {_text("INVALIDFLAG")} AS invalidflag,
           {_text("PRICE_STATUS")} AS price_status
    FROM v3
)
SELECT * FROM t3
UNION ALL
SELECT * FROM t2 WHERE NOT EXISTS (
    SELECT 1 FROM t3 WHERE t3.settlementdate IS NOT DISTINCT FROM t2.settlementdate
      AND t3.runno IS NOT DISTINCT FROM t2.runno AND t3.regionid IS NOT DISTINCT FROM t2.regionid
      AND t3.periodid IS NOT DISTINCT FROM t2.periodid)
"""
