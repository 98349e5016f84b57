"""Plain-SQL statements (DuckDB dialect) of the listing, profile, bar and file jobs.

Each constant states one job's result as plain SQL over the landed tables,
registered as views under their own names; the tests compare the Spark jobs
with them.
"""

READ_SECURITY_MASTER_SQL = """
SELECT listing_ord AS master_ord, symbol, company_name FROM listed_securities"""

FILTER_SYMBOLS_SQL = """
SELECT DISTINCT symbol FROM listed_securities
WHERE symbol <> '' AND upper(substr(symbol, 1, 1)) >= 'N'"""

BAR_DEDUP_SQL = """
SELECT symbol, trade_date, open, high, low, close, adj_close, volume, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) AS rn
      FROM daily_bars) WHERE rn = 1"""

FILE_CORRECTIONS_SQL = """
WITH c AS (
  SELECT file_name, period, landed_at, count(DISTINCT line_no) AS n_lines
  FROM disclosure_lines GROUP BY file_name, period, landed_at
)
SELECT file_name, period, count(*) AS copies, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at, arg_min(n_lines, landed_at) AS lines_first,
       arg_max(n_lines, landed_at) AS lines_last
FROM c GROUP BY file_name, period HAVING count(*) >= 2"""

MISSING_FUND_FILES_SQL = """
WITH funds AS (
  SELECT min(fund_ord) AS fund_ord, fund_name,
         replace(replace(fund_name, ' ', '_'), '/', '_') || '.csv' AS file_name
  FROM fund_manifest GROUP BY fund_name
),
files AS (SELECT DISTINCT period, file_name FROM disclosure_lines),
grid AS (SELECT p.period, f.* FROM (SELECT DISTINCT period FROM files) p CROSS JOIN funds f)
SELECT g.period, g.fund_ord, g.fund_name, g.file_name AS expected_file,
       (SELECT min(x.file_name) FROM files x
        WHERE x.period = g.period AND lower(x.file_name) = lower(g.file_name)) AS near_file
FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM files x WHERE x.period = g.period AND x.file_name = g.file_name)"""

DEDUP_CTE = f"dedup AS ({BAR_DEDUP_SQL})"

ALIGNED_CTES = DEDUP_CTE + """,
cal AS (SELECT DISTINCT trade_date FROM daily_bars),
span AS (SELECT symbol, min(trade_date) AS lo, max(trade_date) AS hi FROM dedup GROUP BY symbol),
aligned AS (
  SELECT g.symbol, g.trade_date,
         last_value(d.adj_close IGNORE NULLS) OVER (
           PARTITION BY g.symbol ORDER BY g.trade_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS adj_close,
         d.adj_close IS NULL AS filled
  FROM (SELECT s.symbol, c.trade_date FROM span s JOIN cal c
        ON c.trade_date BETWEEN s.lo AND s.hi) g
  LEFT JOIN dedup d USING (symbol, trade_date)
)"""

ALIGNED_PRICES_SQL = f"WITH {ALIGNED_CTES}\nSELECT symbol, trade_date, adj_close, filled FROM aligned"

LOG_RETURNS_SQL = f"""WITH {ALIGNED_CTES}
SELECT symbol, trade_date,
       CASE WHEN adj_close > 0 AND prev > 0 THEN ln(adj_close / prev) END AS log_return
FROM (SELECT *, lag(adj_close) OVER w AS prev, row_number() OVER w AS rn
      FROM aligned WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
WHERE rn > 1"""

BAR_QUALITY_REPORT_SQL = f"""WITH {DEDUP_CTE},
distinct_rows AS (SELECT DISTINCT symbol, trade_date, ingested_at FROM daily_bars),
per_day AS (
  SELECT symbol, trade_date, count(*) AS versions,
         count(*) FILTER (WHERE CAST(ingested_at AS DATE) > trade_date) AS late
  FROM distinct_rows GROUP BY symbol, trade_date
)
SELECT r.symbol, r.rows, r.rows - d.n_distinct AS repeats, d.corrected_days, d.late_rows,
       q.null_close, q.bad_range
FROM (SELECT symbol, count(*) AS rows FROM daily_bars GROUP BY symbol) r
JOIN (SELECT symbol, sum(versions) AS n_distinct,
             count(*) FILTER (WHERE versions >= 2) AS corrected_days, sum(late) AS late_rows
      FROM per_day GROUP BY symbol) d USING (symbol)
JOIN (SELECT symbol, count(*) FILTER (WHERE close IS NULL) AS null_close,
             count(*) FILTER (WHERE high < greatest(open, close) OR low > least(open, close)) AS bad_range
      FROM dedup GROUP BY symbol) q USING (symbol)"""

_PROFILE_CTES = f"""syms AS ({FILTER_SYMBOLS_SQL}),
latest AS (
  SELECT vendor_symbol, arg_max(payload, fetched_at) AS payload, count(*) AS fetches
  FROM vendor_profiles GROUP BY vendor_symbol
),
valid AS (
  SELECT s.symbol, l.fetches, CASE WHEN json_valid(l.payload) THEN l.payload END AS j
  FROM syms s LEFT JOIN latest l ON l.vendor_symbol = s.symbol || '.NS'
),
parsed AS (
  SELECT symbol, fetches,
         coalesce(json_type(j) = 'OBJECT', false) AS is_object,
         CASE WHEN json_type(j, '$.longName') = 'VARCHAR' THEN j ->> '$.longName' END AS long_name,
         CASE WHEN json_type(j, '$.shortName') = 'VARCHAR' THEN j ->> '$.shortName' END AS short_name
  FROM valid
)"""

SECURITY_MASTER_BUILD_SQL = f"""WITH {_PROFILE_CTES}
SELECT symbol,
       CASE WHEN is_object THEN coalesce(nullif(long_name, ''), nullif(short_name, ''), '')
            ELSE '' END AS company_name
FROM parsed"""

PROFILE_GAPS_SQL = f"""WITH {_PROFILE_CTES}
SELECT symbol, coalesce(fetches, 0) AS fetches,
       CASE WHEN fetches IS NULL THEN 'missing' WHEN NOT is_object THEN 'invalid_json'
            WHEN coalesce(long_name, '') <> '' THEN 'long_name'
            WHEN coalesce(short_name, '') <> '' THEN 'short_name' ELSE 'empty' END AS source
FROM parsed"""
