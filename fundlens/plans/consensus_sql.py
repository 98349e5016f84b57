r"""Plain-SQL statements (DuckDB dialect) of the file-reading and consensus jobs.

Each constant states one job's result as plain SQL over the landed tables,
registered as views under their own names.  The tests run these in DuckDB
and compare them with the Spark jobs.  The SQL favours clarity over speed:
it numbers lines with unpartitioned-by-block windows and joins freely.
"""

MISSING = "(c IS NULL OR c = '' OR c IN ('NA', 'N/A', 'null', 'NaN', 'None'))"

PLAIN = r"'(?s)^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*$'"


def _num(cell: str) -> str:
    return (
        f"CASE WHEN regexp_matches({cell}, {PLAIN}) "
        rf"THEN CAST(regexp_replace({cell}, '^\s+|\s+$', '', 'g') AS DOUBLE) END"
    )


def _name_key(col: str) -> str:
    s = rf"regexp_replace({col}, '(?i)^EQ([\s-])', '\1')"
    s = rf"regexp_replace({s}, '(?i)^EQ\s*\(RTS-PP\)', '')"
    s = f"replace({s}, '&', 'and')"
    s = f"regexp_replace({s}, '[^A-Za-z0-9]', '', 'g')"
    return f"upper({s})"


FILE_CTES = rf"""
funds AS (
  SELECT min(fund_ord) AS fund_ord, fund_name,
         replace(replace(fund_name, ' ', '_'), '/', '_') || '.csv' AS file_name
  FROM fund_manifest GROUP BY fund_name
),
latest AS (
  SELECT file_name, period, max(landed_at) AS landed_at
  FROM disclosure_lines GROUP BY file_name, period
),
copies AS (
  SELECT l.period, f.fund_ord, f.fund_name, l.file_name, l.landed_at
  FROM latest l JOIN funds f USING (file_name)
),
used AS (
  SELECT DISTINCT c.period, c.fund_ord, c.fund_name, d.line_no, d.line
  FROM disclosure_lines d JOIN copies c USING (file_name, period, landed_at)
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY period, fund_ord ORDER BY line_no) - 1 AS pos
  FROM used
),
recs0 AS (
  SELECT period, fund_ord, fund_name, line_no, pos,
         row_number() OVER (PARTITION BY period, fund_ord ORDER BY line_no) - 1 AS record_no,
         list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND ends_with(c, '"')
                          THEN replace(substr(c, 2, length(c) - 2), '""', '"') ELSE c END
         ) AS cells
  FROM numbered WHERE line <> ''
),
recs AS (
  SELECT *, coalesce(list_position(list_transform(cells, lambda c: {MISSING}), true) - 1,
                     len(cells)) AS miss
  FROM recs0
),
head AS (
  SELECT period, fund_ord,
         bool_or(record_no = 4 AND len(list_filter(cells, lambda c: contains(lower(c), '% of aum'))) > 0) AS marker,
         max(CASE WHEN record_no = 2 THEN len(cells) END) AS w2,
         max(CASE WHEN record_no = 3 THEN len(cells) END) AS w3
  FROM recs WHERE record_no BETWEEN 2 AND 4 GROUP BY period, fund_ord
),
layout AS (
  SELECT c.period, c.fund_ord,
         CASE WHEN coalesce(h.marker, false) THEN 'marker' ELSE 'plain' END AS layout,
         CASE WHEN coalesce(h.marker, false) THEN 3 ELSE 2 END AS header_record,
         CASE WHEN coalesce(h.marker, false) THEN 4 ELSE 3 END AS body_start,
         coalesce(CASE WHEN coalesce(h.marker, false) THEN h.w3 ELSE h.w2 END, 0) AS width
  FROM copies c LEFT JOIN head h USING (period, fund_ord)
),
body AS (
  SELECT r.*, l.width FROM recs r JOIN layout l USING (period, fund_ord)
  WHERE r.record_no >= l.body_start
),
stops AS (
  SELECT period, fund_ord, min(record_no) AS stop_record
  FROM body WHERE miss < width GROUP BY period, fund_ord
),
kept AS (
  SELECT b.* FROM body b LEFT JOIN stops s USING (period, fund_ord)
  WHERE s.stop_record IS NULL OR b.record_no < s.stop_record
),
holdings AS (
  SELECT period, fund_ord, fund_name, record_no AS row_ord, cells[1] AS raw_name,
         {_num('cells[2]')} AS holding, {_num('cells[3]')} AS cur, {_num('cells[5]')} AS prev
  FROM kept
)"""

CONSENSUS_CTES = FILE_CTES + rf""",
coerced AS (
  SELECT period, fund_ord, fund_name, row_ord, raw_name,
         coalesce(holding, 0) AS holding, coalesce(cur, 0) AS cur, coalesce(prev, 0) AS prev,
         CAST((holding IS NULL)::INT + (cur IS NULL)::INT + (prev IS NULL)::INT AS INT) AS bad_cells
  FROM holdings
),
live AS (
  SELECT * FROM coerced
  WHERE NOT (cur = 0 AND prev = 0)
    AND raw_name NOT IN (SELECT raw_name FROM excluded_names)
),
scored AS (
  SELECT *,
    CASE WHEN prev = 0 AND cur > 0 THEN 1.0 WHEN cur = 0 AND prev > 0 THEN -1.0
         WHEN prev > 0 AND cur > prev THEN 0.5 WHEN prev > 0 AND cur > 0 AND cur < prev THEN -0.5
         ELSE 0.0 END AS score,
    CASE WHEN prev = 0 AND cur > 0 THEN cur WHEN cur = 0 AND prev > 0 THEN -prev
         WHEN prev > 0 AND cur > prev THEN cur - prev
         WHEN prev > 0 AND cur > 0 AND cur < prev THEN cur - prev ELSE 0.0 END AS movement
  FROM live
),
prepared AS (
  SELECT listing_ord AS master_ord, symbol, company_name, {_name_key('company_name')} AS name_key
  FROM listed_securities
  WHERE company_name IS NOT NULL AND {_name_key('company_name')} <> ''
),
pindex AS (
  SELECT prefix, count(*) AS n, CASE WHEN count(*) = 1 THEN min(symbol) END AS symbol
  FROM (SELECT symbol, substr(name_key, 1, n) AS prefix
        FROM prepared, LATERAL (SELECT unnest(generate_series(2, least(length(name_key), 20))) AS n)
        WHERE length(name_key) >= 2)
  GROUP BY prefix
),
names AS (
  SELECT raw_name, {_name_key('raw_name')} AS name_key FROM (SELECT DISTINCT raw_name FROM holdings)
),
probes AS (
  SELECT nm.raw_name, max(CASE WHEN i.n = 1 THEN i.symbol END) AS symbol,
         bool_or(i.n IS NULL) AS has_gap
  FROM (SELECT raw_name, substr(name_key, 1, n) AS prefix
        FROM names, LATERAL (SELECT unnest(generate_series(2, least(length(name_key), 20))) AS n)
        WHERE length(name_key) >= 2) nm
  LEFT JOIN pindex i USING (prefix)
  GROUP BY nm.raw_name
),
matches AS (
  SELECT n.raw_name, n.name_key, p.symbol,
         CASE WHEN length(n.name_key) < 2 THEN 'too_short' WHEN p.symbol IS NOT NULL THEN 'matched'
              WHEN p.has_gap THEN 'no_match' ELSE 'ambiguous' END AS reason
  FROM names n LEFT JOIN probes p USING (raw_name)
),
resolved AS (
  SELECT s.*, m.symbol FROM scored s JOIN matches m USING (raw_name) WHERE m.symbol IS NOT NULL
),
positions AS (
  SELECT period, fund_ord, symbol, fund_name, row_ord, raw_name, holding, movement, score
  FROM (SELECT *, row_number() OVER (PARTITION BY period, fund_ord, symbol ORDER BY row_ord DESC) AS rn
        FROM resolved) WHERE rn = 1
),
company AS (
  SELECT symbol, arg_min(company_name, master_ord) AS company_name FROM prepared GROUP BY symbol
),
totals AS (
  SELECT period, symbol, sum(holding) AS total_holdings, sum(movement) AS total_movement,
         sum(score) AS total_score, count(*) AS n_funds
  FROM positions GROUP BY period, symbol
),
report AS (
  SELECT t.period, t.symbol, c.company_name, t.total_score, t.total_movement, t.total_holdings,
         CASE WHEN sum(t.total_holdings) OVER (PARTITION BY t.period) = 0 THEN 0.0
              ELSE 100.0 * t.total_holdings / sum(t.total_holdings) OVER (PARTITION BY t.period)
         END AS normalised_holdings
  FROM totals t LEFT JOIN company c USING (symbol)
)"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


READ_FUND_MANIFEST_SQL = _with(FILE_CTES, "SELECT fund_ord, fund_name, file_name FROM funds")
DISCLOSURE_INGEST_SQL = _with(FILE_CTES, "SELECT * FROM holdings")
DETECT_HEADER_SQL = _with(
    FILE_CTES,
    "SELECT period, fund_ord, layout, CAST(header_record AS INT) AS header_record, "
    "CAST(body_start AS INT) AS body_start, CAST(width AS INT) AS width FROM layout",
)
TRUNCATE_AT_INCOMPLETE_ROW_SQL = _with(FILE_CTES, """
SELECT c.period, c.fund_ord, s.stop_record,
       count(b.record_no) FILTER (WHERE s.stop_record IS NULL OR b.record_no < s.stop_record) AS kept_rows,
       count(b.record_no) FILTER (WHERE b.record_no >= s.stop_record) AS dropped_rows
FROM copies c LEFT JOIN body b USING (period, fund_ord) LEFT JOIN stops s USING (period, fund_ord)
GROUP BY c.period, c.fund_ord, s.stop_record""")
COERCE_POSITIONS_SQL = _with(
    CONSENSUS_CTES,
    "SELECT period, fund_ord, row_ord, raw_name, holding, cur, prev, bad_cells FROM coerced",
)
DROP_EMPTY_POSITIONS_SQL = _with(
    CONSENSUS_CTES,
    "SELECT period, fund_ord, row_ord, raw_name, holding, cur, prev FROM coerced "
    "WHERE NOT (cur = 0 AND prev = 0)",
)
EXCLUDE_SECURITIES_SQL = _with(
    CONSENSUS_CTES,
    "SELECT period, fund_ord, row_ord, raw_name, holding, cur, prev FROM holdings "
    "WHERE raw_name NOT IN (SELECT raw_name FROM excluded_names)",
)
SCORE_MOVEMENT_SQL = _with(
    CONSENSUS_CTES,
    "SELECT period, fund_ord, row_ord, raw_name, holding, score, movement FROM scored",
)
NORMALISE_NAMES_SQL = _with(CONSENSUS_CTES, "SELECT raw_name, name_key FROM names")
PREPARE_MASTER_SQL = _with(CONSENSUS_CTES, "SELECT master_ord, symbol, company_name, name_key FROM prepared")
PREFIX_INDEX_SQL = _with(CONSENSUS_CTES, "SELECT prefix, n, symbol FROM pindex")
MATCH_PREFIX_SQL = _with(CONSENSUS_CTES, "SELECT raw_name, name_key, symbol, reason FROM matches")
ATTACH_COMPANY_NAME_SQL = _with(
    CONSENSUS_CTES,
    "SELECT DISTINCT m.symbol, c.company_name FROM matches m JOIN company c USING (symbol)",
)
KEEP_LAST_POSITION_SQL = _with(
    CONSENSUS_CTES,
    "SELECT period, fund_ord, symbol, row_ord, raw_name, holding, movement, score FROM positions",
)
OVERWRITTEN_POSITIONS_SQL = _with(CONSENSUS_CTES, """
SELECT r.period, r.fund_ord, r.row_ord, r.symbol, r.raw_name, r.holding, k.kept_row_ord
FROM resolved r JOIN (SELECT period, fund_ord, symbol, max(row_ord) AS kept_row_ord
                      FROM resolved GROUP BY ALL) k USING (period, fund_ord, symbol)
WHERE r.row_ord < k.kept_row_ord""")
SECURITY_TOTALS_SQL = _with(
    CONSENSUS_CTES,
    "SELECT period, symbol, total_holdings, total_movement, total_score, n_funds FROM totals",
)
NORMALISE_HOLDINGS_SQL = _with(
    CONSENSUS_CTES, "SELECT period, symbol, total_holdings, normalised_holdings FROM report"
)
CONSENSUS_REPORT_SQL = _with(CONSENSUS_CTES, "SELECT * FROM report")
HOLDINGS_MATRIX_SQL = _with(CONSENSUS_CTES, """
SELECT p.period, p.symbol, c.company_name, p.fund_ord, p.fund_name, p.holding
FROM positions p LEFT JOIN company c USING (symbol)""")
MOVEMENT_MATRIX_SQL = _with(CONSENSUS_CTES, """
SELECT p.period, p.symbol, c.company_name, p.fund_ord, p.fund_name, p.movement
FROM positions p LEFT JOIN company c USING (symbol)""")
SECURITY_FUND_COUNT_SQL = _with(CONSENSUS_CTES, """
SELECT period, symbol, count(*) AS n_funds, count(*) FILTER (WHERE score > 0) AS n_buying,
       count(*) FILTER (WHERE score < 0) AS n_selling
FROM positions GROUP BY period, symbol""")
FUND_ACTIVITY_SUMMARY_SQL = _with(CONSENSUS_CTES, """
SELECT period, fund_ord,
       count(*) FILTER (WHERE score = 1) AS entries, count(*) FILTER (WHERE score = -1) AS exits,
       count(*) FILTER (WHERE score = 0.5) AS increases, count(*) FILTER (WHERE score = -0.5) AS decreases,
       count(*) FILTER (WHERE score = 0) AS unchanged, count(*) AS n_rows, sum(movement) AS net_movement
FROM scored GROUP BY period, fund_ord""")
UNRESOLVED_NAMES_SQL = _with(CONSENSUS_CTES, """
SELECT s.period, s.raw_name, m.name_key, m.reason, count(*) AS n_rows,
       count(DISTINCT s.fund_ord) AS n_funds
FROM scored s JOIN matches m USING (raw_name) WHERE m.symbol IS NULL
GROUP BY s.period, s.raw_name, m.name_key, m.reason""")
EXCLUDED_POSITIONS_SQL = _with(FILE_CTES, """
SELECT period, raw_name, count(*) AS n_rows, count(DISTINCT fund_ord) AS n_funds,
       sum(coalesce(holding, 0)) AS total_holding
FROM holdings WHERE raw_name IN (SELECT raw_name FROM excluded_names)
GROUP BY period, raw_name""")
TOP_CONSENSUS_MOVES_SQL = _with(CONSENSUS_CTES, """
SELECT * FROM (
  SELECT period, 'buy' AS side, CAST(row_number() OVER (PARTITION BY period
           ORDER BY total_score DESC, total_movement DESC, symbol) AS INT) AS rank,
         symbol, total_score, total_movement FROM report
  UNION ALL
  SELECT period, 'sell', CAST(row_number() OVER (PARTITION BY period
           ORDER BY total_score, total_movement, symbol) AS INT),
         symbol, total_score, total_movement FROM report
) WHERE rank <= 20""")
CONSENSUS_WEIGHT_CHANGE_SQL = _with(
    CONSENSUS_CTES + ",\nperiods AS (SELECT DISTINCT period FROM report)", """
SELECT coalesce(c.period, p.period) AS period, coalesce(c.symbol, p.symbol) AS symbol,
       coalesce(c.normalised_holdings, 0) AS weight, coalesce(p.normalised_holdings, 0) AS prev_weight,
       coalesce(c.normalised_holdings, 0) - coalesce(p.normalised_holdings, 0) AS change
FROM report c FULL JOIN (SELECT CAST(period + INTERVAL 1 MONTH AS DATE) AS period, symbol,
                                normalised_holdings FROM report) p
  ON c.period = p.period AND c.symbol = p.symbol
WHERE coalesce(c.period, p.period) IN (SELECT period FROM periods)
  AND CAST(coalesce(c.period, p.period) - INTERVAL 1 MONTH AS DATE) IN (SELECT period FROM periods)""")
FUND_OVERLAP_SQL = _with(CONSENSUS_CTES, """
SELECT period, fund_ord, rank, peer_fund_ord, overlap, n_shared FROM (
  SELECT period, fund_ord, peer_fund_ord, overlap, n_shared,
         CAST(row_number() OVER (PARTITION BY period, fund_ord
                                 ORDER BY round(overlap, 9) DESC, peer_fund_ord) AS INTEGER) AS rank
  FROM (
    SELECT a.period, a.fund_ord, b.fund_ord AS peer_fund_ord,
           sum(least(a.holding, b.holding)) AS overlap, count(*) AS n_shared
    FROM positions a JOIN positions b
      ON a.period = b.period AND a.symbol = b.symbol AND a.fund_ord <> b.fund_ord
    WHERE a.holding > 0 AND b.holding > 0
    GROUP BY a.period, a.fund_ord, b.fund_ord
  )
) WHERE rank <= 5""")
FUND_CONCENTRATION_SQL = _with(CONSENSUS_CTES, """
SELECT period, fund_ord, count(*) AS n_positions, sum(holding) AS total,
       sum(holding) FILTER (WHERE rn <= 10) / sum(holding) AS top10_share,
       sum((holding / t) * (holding / t)) AS hhi
FROM (SELECT period, fund_ord, holding,
             row_number() OVER (PARTITION BY period, fund_ord ORDER BY holding DESC) AS rn,
             sum(holding) OVER (PARTITION BY period, fund_ord) AS t
      FROM positions WHERE holding > 0)
GROUP BY period, fund_ord""")
FUND_HOLDING_HISTORY_SQL = _with(CONSENSUS_CTES, """
SELECT fund_ord, symbol, count(DISTINCT period) AS months_held, min(period) AS first_period,
       max(period) AS last_period,
       date_diff('month', min(period), max(period)) + 1 - count(DISTINCT period) AS gap_months,
       arg_max(holding, period) AS last_holding
FROM positions WHERE holding > 0 GROUP BY fund_ord, symbol""")
FUND_FILE_AUDIT_SQL = _with(FILE_CTES, """
SELECT g.period, g.fund_ord, g.fund_name, cp.copies IS NOT NULL AS has_file,
       coalesce(cp.copies, 0) AS copies, cp.last_landed_at, l.layout, t.body_records, t.kept_rows,
       t.stop_record
FROM (SELECT p.period, f.fund_ord, f.fund_name, f.file_name
      FROM (SELECT DISTINCT period FROM disclosure_lines) p CROSS JOIN funds f) g
LEFT JOIN (SELECT file_name, period, count(DISTINCT landed_at) AS copies,
                  max(landed_at) AS last_landed_at
           FROM disclosure_lines GROUP BY file_name, period) cp USING (file_name, period)
LEFT JOIN layout l ON l.period = g.period AND l.fund_ord = g.fund_ord AND cp.copies IS NOT NULL
LEFT JOIN (SELECT c.period, c.fund_ord, s.stop_record, count(b.record_no) AS body_records,
                  count(b.record_no) FILTER (WHERE s.stop_record IS NULL
                                             OR b.record_no < s.stop_record) AS kept_rows
           FROM copies c LEFT JOIN body b USING (period, fund_ord)
           LEFT JOIN stops s USING (period, fund_ord)
           GROUP BY c.period, c.fund_ord, s.stop_record) t
  ON t.period = g.period AND t.fund_ord = g.fund_ord AND cp.copies IS NOT NULL""")
APPROX_TOP_HELD_SECURITIES_SQL = _with(CONSENSUS_CTES, """
SELECT period, CAST(rank AS INTEGER) AS rank, symbol, n_funds_est FROM (
  SELECT period, symbol, CAST(count(*) AS DOUBLE) AS n_funds_est,
         row_number() OVER (PARTITION BY period ORDER BY count(*) DESC, symbol) AS rank
  FROM positions GROUP BY period, symbol
) WHERE rank <= 20""")


def _canonical(col: str) -> str:
    # White space here is ASCII white space or any Unicode separator, as the
    # Spark cleaner's Unicode-aware pattern sees it.
    s = rf"regexp_replace({col}, '^EQ[\s\pZ]*-*[\s\pZ]*', '')"
    s = rf"regexp_replace({s}, '^EQ \(RTS-PP\)', '')"
    s = f"regexp_replace({s}, '[^A-Za-z0-9]', '', 'g')"
    return f"regexp_replace({s}, '(?i)^(?:ltd.|ltd*|limited)$', '')"


HEADERLESS_CTES = FILE_CTES + rf""",
pre AS (SELECT * FROM recs WHERE pos >= 4),
pre_width AS (
  SELECT period, fund_ord, arg_min(len(cells), pos) AS width FROM pre GROUP BY period, fund_ord
),
pre_stop AS (
  SELECT p.period, p.fund_ord, min(p.pos) AS stop_pos
  FROM pre p JOIN pre_width w USING (period, fund_ord) WHERE p.miss < w.width
  GROUP BY p.period, p.fund_ord
),
curated AS (
  SELECT p.period, p.fund_ord, p.fund_name, p.pos AS row_ord, p.cells[1] AS raw_name,
         {_num('p.cells[2]')} AS holding, {_num('p.cells[3]')} AS cur, {_num('p.cells[5]')} AS prev
  FROM pre p LEFT JOIN pre_stop s USING (period, fund_ord)
  WHERE s.stop_pos IS NULL OR p.pos < s.stop_pos
),
canon AS (SELECT raw_name, {_canonical('raw_name')} AS name FROM (SELECT DISTINCT raw_name FROM curated)),
rule_list AS (SELECT row_number() OVER (ORDER BY rule_ord) AS k, old, new FROM alias_rules),
alias_inputs AS (
  SELECT name FROM canon
  UNION SELECT {_canonical('company_name')} FROM listed_securities WHERE company_name IS NOT NULL
),
fold AS (
  WITH RECURSIVE f(name, k, s) AS (
    SELECT name, 0, name FROM alias_inputs
    UNION ALL
    SELECT f.name, f.k + 1, CASE WHEN r.old = '' THEN f.s ELSE replace(f.s, r.old, r.new) END
    FROM f JOIN rule_list r ON r.k = f.k + 1
  )
  SELECT name, s AS aliased FROM f WHERE k = (SELECT count(*) FROM rule_list)
),
changed AS (
  SELECT c.*, c.cur - coalesce(c.prev, 0) AS change, a.aliased AS name
  FROM curated c JOIN canon n USING (raw_name) JOIN fold a ON a.name = n.name
  WHERE c.cur IS NOT NULL
),
first_rows AS (
  SELECT period, fund_ord, name, row_ord, holding, change FROM (
    SELECT *, row_number() OVER (PARTITION BY period, fund_ord, name ORDER BY row_ord) AS rn
    FROM changed) WHERE rn = 1
),
merged AS (
  SELECT l.period, l.label AS name, v.fund_ord, v.row_ord, v.holding, v.change
  FROM (SELECT period, lower(name) AS lname, arg_min(name, (fund_ord, row_ord)) AS label
        FROM first_rows GROUP BY period, lower(name)) l
  JOIN (SELECT period, lower(name) AS lname, fund_ord, arg_max(row_ord, row_ord) AS row_ord,
               arg_max(holding, row_ord) AS holding, arg_max(change, row_ord) AS change
        FROM first_rows GROUP BY period, lower(name), fund_ord) v USING (period, lname)
),
master_keys AS (
  SELECT key, arg_max(symbol, listing_ord) AS symbol FROM (
    SELECT a.aliased AS key, l.symbol, l.listing_ord
    FROM listed_securities l JOIN fold a ON a.name = {_canonical('l.company_name')}
    WHERE l.company_name IS NOT NULL)
  WHERE key <> '' GROUP BY key
),
exact AS (
  SELECT m.name, k.symbol FROM (SELECT DISTINCT name FROM merged) m
  LEFT JOIN master_keys k ON k.key = m.name
)"""

SKIP_PREAMBLE_SQL = _with(HEADERLESS_CTES, """
SELECT period, fund_ord, fund_name, row_ord, raw_name, holding, cur, prev FROM curated""")
POSITION_CHANGE_SQL = _with(HEADERLESS_CTES, """
SELECT period, fund_ord, row_ord, raw_name, cur, prev, change FROM changed""")
CANONICALISE_NAMES_SQL = _with(HEADERLESS_CTES, "SELECT raw_name, name FROM canon")
APPLY_ALIASES_SQL = _with(HEADERLESS_CTES, "SELECT name, aliased FROM fold")
KEEP_FIRST_POSITION_SQL = _with(HEADERLESS_CTES, """
SELECT period, fund_ord, name, row_ord, holding, change FROM first_rows""")
MERGE_CASE_VARIANTS_SQL = _with(HEADERLESS_CTES, """
SELECT period, name, fund_ord, row_ord, holding, change FROM merged""")
MATCH_EXACT_SQL = _with(HEADERLESS_CTES, "SELECT name, symbol FROM exact")
NAME_CHANGE_MATRIX_SQL = _with(HEADERLESS_CTES, """
SELECT m.period, m.name, m.fund_ord, f.fund_name, m.change, e.symbol
FROM merged m JOIN funds f USING (fund_ord) LEFT JOIN exact e USING (name)""")


def _watch_ctes() -> str:
    from fundlens.operators.listing_sql import ALIGNED_CTES

    return CONSENSUS_CTES + ",\n" + ALIGNED_CTES + """,
watch AS (
  SELECT rank, symbol, normalised_holdings,
         normalised_holdings / sum(normalised_holdings) OVER () AS weight
  FROM (SELECT CAST(row_number() OVER (ORDER BY normalised_holdings DESC, symbol) AS INTEGER) AS rank,
               symbol, normalised_holdings
        FROM report
        WHERE period = (SELECT max(period) FROM report) AND normalised_holdings > 0
          AND symbol IN (SELECT symbol FROM daily_bars))
  WHERE rank <= 50
),
rets AS (
  SELECT symbol, trade_date,
         CASE WHEN adj_close > 0 AND prev > 0 THEN ln(adj_close / prev) END AS log_return
  FROM (SELECT *, lag(adj_close) OVER w AS prev, row_number() OVER w AS rn
        FROM aligned WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
  WHERE rn > 1 AND symbol IN (SELECT symbol FROM watch)
),
full_days AS (
  SELECT trade_date FROM rets WHERE log_return IS NOT NULL
  GROUP BY trade_date HAVING count(*) = (SELECT count(*) FROM watch)
),
daily AS (
  SELECT r.trade_date, sum(w.weight * r.log_return) AS r
  FROM rets r JOIN watch w USING (symbol) WHERE r.trade_date IN (SELECT trade_date FROM full_days)
  GROUP BY r.trade_date
)"""


SCAN_FUND_FILES_SQL = _with(FILE_CTES, """
SELECT n.period, n.fund_ord, n.fund_name, n.line_no, n.pos, r.record_no, n.line
FROM numbered n LEFT JOIN recs0 r USING (period, fund_ord, line_no)""")
REPORT_CSV_EXPORT_SQL = _with(CONSENSUS_CTES, "SELECT * FROM report")
REPORT_CSV_RELOAD_SQL = _with(CONSENSUS_CTES, """
SELECT *, CAST(NULL AS DOUBLE) AS current_price, CAST(NULL AS DOUBLE) AS high_52w,
       CAST(NULL AS DOUBLE) AS low_52w FROM report""")
CONSENSUS_WATCHLIST_SQL = _with(_watch_ctes(), """
SELECT rank, symbol, normalised_holdings, weight FROM watch""")
WATCHLIST_BARS_SQL = _with(_watch_ctes(), """
SELECT symbol, trade_date, open, high, low, close, adj_close, volume
FROM dedup WHERE symbol IN (SELECT symbol FROM watch)""")
RETURN_COVARIANCE_SQL = _with(_watch_ctes(), """
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(x.trade_date) AS n_days,
       CASE WHEN count(x.trade_date) >= 2 THEN 252 * covar_samp(x.ra, x.rb) END AS covariance
FROM watch a JOIN watch b ON a.symbol <= b.symbol
LEFT JOIN (SELECT p.symbol AS sa, q.symbol AS sb, p.trade_date, p.log_return AS ra, q.log_return AS rb
           FROM rets p JOIN rets q USING (trade_date)
           WHERE p.log_return IS NOT NULL AND q.log_return IS NOT NULL) x
  ON x.sa = a.symbol AND x.sb = b.symbol
GROUP BY a.symbol, b.symbol""")
CONSENSUS_PORTFOLIO_PERFORMANCE_SQL = _with(_watch_ctes(), """
SELECT count(*) AS n_days, 252 * avg(r) AS annual_return,
       CASE WHEN count(*) >= 2 THEN sqrt(252) * stddev_samp(r) END AS annual_volatility,
       CASE WHEN count(*) >= 2 AND stddev_samp(r) <> 0
            THEN (252 * avg(r) - 0.065) / (sqrt(252) * stddev_samp(r)) END AS sharpe
FROM daily""")
