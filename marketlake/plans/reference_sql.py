"""Reference SQL (DuckDB dialect) stating what several jobs return.

Used by the tests as an independent statement of the results: each constant
is a complete query over the landed feeds registered as views named
``listings``, ``markets``, ``bar_responses`` and ``news_feed``.  The SQL is
written the straightforward, sequential way (for example the SIC rule runs as
a recursive scan in row order), which is exactly what the Spark jobs must not
do at scale, so agreement between the two is a real check.

Queries are assembled from named common table expressions; ``_with`` pulls
in each fragment's dependencies in order.
"""

from __future__ import annotations

# Blank text: empty or only Unicode white space / ASCII separators U+001C..U+001F.
_BLANK_RE = r"^[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]*$"
_NUM_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _nb(c: str, alias: str | None = None) -> str:
    return f"CASE WHEN regexp_matches({c}, '{_BLANK_RE}') THEN NULL ELSE {c} END AS {alias or c}"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{_NUM_RE}') THEN TRY_CAST({c} AS DOUBLE) END"


_F: dict[str, tuple[tuple[str, ...], str]] = {}


def _frag(name: str, deps: tuple[str, ...], body: str) -> None:
    _F[name] = (deps, body)


def _with(final: str, *names: str) -> str:
    order: list[str] = []

    def visit(n: str) -> None:
        if n in order:
            return
        for d in _F[n][0]:
            visit(d)
        order.append(n)

    for n in names:
        visit(n)
    recursive = "RECURSIVE " if any("UNION ALL" in _F[n][1] and "sic_scan" in n for n in order) else ""
    ctes = ",\n".join(f"{n} AS (\n{_F[n][1]}\n)" for n in order)
    return f"WITH {recursive}{ctes}\n{final}"


# ------------------------------------------------------------------ bars
_frag("bar_elems", (), """
SELECT response_id, request_date, fetched_at,
       unnest(json_extract(body, '$.results[*]')) AS bar,
       generate_subscripts(json_extract(body, '$.results[*]'), 1) - 1 AS pos
FROM bar_responses
WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body)
  AND json_type(body, '$.results') = 'ARRAY'""")

_frag("bar_fields", ("bar_elems",), f"""
SELECT response_id, request_date, fetched_at, pos,
       json_extract_string(bar, '$.T') AS tk, json_extract_string(bar, '$.v') AS v,
       json_extract_string(bar, '$.vw') AS vw, json_extract_string(bar, '$.o') AS o,
       json_extract_string(bar, '$.c') AS c, json_extract_string(bar, '$.h') AS h,
       json_extract_string(bar, '$.l') AS l, json_extract_string(bar, '$.t') AS te,
       json_extract_string(bar, '$.n') AS n, json_extract_string(bar, '$.otc') AS otc
FROM bar_elems""")

_frag("bar_checked", ("bar_fields",), f"""
SELECT *,
  CASE WHEN tk IS NULL OR v IS NULL OR vw IS NULL OR o IS NULL OR c IS NULL OR h IS NULL
            OR l IS NULL OR te IS NULL OR n IS NULL THEN 'missing_field'
       WHEN ({_num('v')}) IS NULL OR ({_num('vw')}) IS NULL OR ({_num('o')}) IS NULL
            OR ({_num('c')}) IS NULL OR ({_num('h')}) IS NULL OR ({_num('l')}) IS NULL
            OR ({_num('te')}) IS NULL OR ({_num('n')}) IS NULL THEN 'bad_number' END AS problem
FROM bar_fields""")

_frag("parsed", ("bar_checked",), f"""
SELECT response_id, fetched_at, tk AS ticker,
       DATE '1970-01-01' + CAST(floor(CAST(trunc({_num('te')}) AS BIGINT) / 86400000) AS INTEGER) AS trade_date,
       CAST(trunc({_num('te')}) AS BIGINT) AS epoch_ms,
       CAST(round_even({_num('v')}, 0) AS BIGINT) AS volume,
       {_num('vw')} AS volume_weighted, {_num('o')} AS open, {_num('c')} AS close,
       {_num('h')} AS high, {_num('l')} AS low,
       CAST(trunc({_num('n')}) AS BIGINT) AS num_of_trades,
       CASE WHEN lower(otc) = 'true' THEN true END AS is_otc, pos
FROM bar_checked WHERE problem IS NULL""")

_frag("daily", ("parsed",), """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at, response_id, pos) AS rn
  FROM parsed) WHERE rn = 1""")

PARSE_BAR_RESPONSES = _with("""
SELECT response_id, fetched_at, ticker, trade_date, epoch_ms, volume, volume_weighted, open, close,
       high, low, num_of_trades, is_otc FROM parsed""", "parsed")

BAR_REJECTS = _with("""
SELECT response_id, request_date, CAST(NULL AS VARCHAR) AS ticker,
       CASE WHEN status_code <> 200 THEN 'http_error' ELSE 'invalid_json' END AS reason
FROM bar_responses
WHERE status_code <> 200 OR body IS NULL OR NOT json_valid(body)
UNION ALL
SELECT response_id, request_date, tk AS ticker, problem AS reason FROM bar_checked WHERE problem IS NOT NULL
""", "bar_checked")

DAILY_BARS = _with("""
SELECT ticker, trade_date, response_id, epoch_ms, volume, volume_weighted, open, close, high, low,
       num_of_trades, is_otc FROM daily""", "daily")

BAR_QUALITY_CHECKS = _with("""
SELECT ticker, trade_date, rules FROM (
  SELECT ticker, trade_date, list_filter([
    CASE WHEN high < low THEN 'high_below_low' END,
    CASE WHEN open < low OR open > high THEN 'open_outside_range' END,
    CASE WHEN close < low OR close > high THEN 'close_outside_range' END,
    CASE WHEN volume_weighted < low OR volume_weighted > high THEN 'vwap_outside_range' END,
    CASE WHEN volume <= 0 THEN 'nonpositive_volume' END,
    CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'nonpositive_price' END
  ], lambda x: x IS NOT NULL) AS rules FROM daily) WHERE len(rules) > 0""", "daily")

BAR_CORRECTIONS = _with("""
SELECT ticker, trade_date, count(*) AS copies,
       arg_min(close, (fetched_at, response_id, pos)) AS kept_close,
       arg_max(close, (fetched_at, response_id, -pos)) AS last_close
FROM parsed GROUP BY ticker, trade_date
HAVING count(DISTINCT (open, close, high, low, volume_weighted, volume, num_of_trades)) > 1""", "parsed")

# ------------------------------------------------------------------ master data
_COMPANY_FIELDS = ("id", "name", "ticker", "exchange", "isDelisted", "category", "sector", "industry", "sic",
                   "currency", "location")
_TEXT = [c for c in _COMPANY_FIELDS if c != "isDelisted"]

_frag("clean_l", (), f"""
SELECT DISTINCT * FROM (
  SELECT snapshot_date, {', '.join(_nb(c) if c in _TEXT else c for c in _COMPANY_FIELDS)} FROM listings)
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in _COMPANY_FIELDS)}""")

_frag("cand", (), f"""
SELECT DISTINCT * FROM (
  SELECT snapshot_date, {', '.join(_nb(c) if c in _TEXT else c for c in _COMPANY_FIELDS)} FROM listings
  WHERE exchange IN ('NYSE', 'NASDAQ') AND currency = 'USD')
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in _COMPANY_FIELDS)}""")

_frag("reg_rows", (), f"""
SELECT DISTINCT * FROM (SELECT snapshot_date, {_nb('region', 'region_name')}, {_nb('local_open', 'region_local_open')},
       {_nb('local_close', 'region_local_close')} FROM markets)
WHERE region_name IS NOT NULL AND region_local_open IS NOT NULL AND region_local_close IS NOT NULL""")

_frag("regions", ("reg_rows",), """
SELECT row_number() OVER (ORDER BY snapshot_date, region_name) AS region_id, region_name, region_local_open,
       region_local_close, snapshot_date AS added_on FROM (
  SELECT *, row_number() OVER (PARTITION BY region_name
                               ORDER BY snapshot_date, region_local_open, region_local_close) AS rn
  FROM reg_rows) WHERE rn = 1""")

_frag("ex_rows", (), f"""
SELECT DISTINCT * FROM (
  SELECT snapshot_date, {_nb('region')}, {_nb('x', 'exchange_name')} FROM (
    SELECT snapshot_date, region, unnest(string_split(primary_exchanges, ', ')) AS x FROM markets
    WHERE primary_exchanges IS NOT NULL))
WHERE region IS NOT NULL AND exchange_name IS NOT NULL""")

_frag("exchanges", ("ex_rows", "regions"), """
SELECT row_number() OVER (ORDER BY added_on, exchange_name) AS exchange_id, exchange_name,
       region_id AS exchange_region_id, region AS region_name, added_on FROM (
  SELECT e.snapshot_date AS added_on, e.exchange_name, e.region, r.region_id,
         row_number() OVER (PARTITION BY e.exchange_name ORDER BY e.snapshot_date, e.region) AS rn
  FROM ex_rows e JOIN regions r ON r.region_name = e.region AND r.added_on <= e.snapshot_date)
WHERE rn = 1""")

_frag("industries", (), f"""
SELECT row_number() OVER (ORDER BY added_on, industry_name, industry_sector) AS industry_id, industry_name,
       industry_sector, added_on FROM (
  SELECT industry_name, industry_sector, min(snapshot_date) AS added_on FROM (
    SELECT snapshot_date, {_nb('industry', 'industry_name')}, {_nb('sector', 'industry_sector')} FROM listings)
  WHERE industry_name IS NOT NULL AND industry_sector IS NOT NULL GROUP BY ALL)""")

_frag("sic_rows", (), f"""
SELECT CAST(sic AS INTEGER) AS sic_id, sic_industry, sic_sector, min(snapshot_date) AS added_on FROM (
  SELECT snapshot_date, {_nb('sic')}, {_nb('sicIndustry', 'sic_industry')}, {_nb('sicSector', 'sic_sector')}
  FROM listings)
WHERE sic IS NOT NULL AND sic_industry IS NOT NULL AND sic_sector IS NOT NULL AND regexp_matches(sic, '^[0-9]+$')
GROUP BY ALL""")

_frag("sic_ordered", ("sic_rows",), """
SELECT *, row_number() OVER (ORDER BY added_on, sic_id, sic_industry, sic_sector) AS rn FROM sic_rows""")

_frag("sic_scan", ("sic_ordered",), """
SELECT 0 AS rn, CAST([] AS INTEGER[]) AS codes, CAST([] AS VARCHAR[]) AS pairs, false AS ok
UNION ALL
SELECT o.rn,
       CASE WHEN NOT list_contains(s.codes, o.sic_id) AND NOT list_contains(s.pairs, o.sic_industry || chr(1) || o.sic_sector)
            THEN list_append(s.codes, o.sic_id) ELSE s.codes END,
       CASE WHEN NOT list_contains(s.codes, o.sic_id) AND NOT list_contains(s.pairs, o.sic_industry || chr(1) || o.sic_sector)
            THEN list_append(s.pairs, o.sic_industry || chr(1) || o.sic_sector) ELSE s.pairs END,
       NOT list_contains(s.codes, o.sic_id) AND NOT list_contains(s.pairs, o.sic_industry || chr(1) || o.sic_sector)
FROM sic_scan s JOIN sic_ordered o ON o.rn = s.rn + 1""")

_frag("sics", ("sic_scan",), """
SELECT o.sic_id, o.sic_industry, o.sic_sector, o.added_on FROM sic_ordered o JOIN sic_scan s USING (rn) WHERE s.ok""")

_frag("checked", ("cand", "exchanges", "industries", "sics"), """
SELECT c.*, CASE WHEN regexp_matches(c.sic, '^[0-9]+$') THEN TRY_CAST(c.sic AS INTEGER) END AS code,
  CASE WHEN NOT regexp_matches(c.sic, '^[0-9]+$') OR TRY_CAST(c.sic AS INTEGER) IS NULL THEN 'bad_sic'
       WHEN e.added_on IS NULL OR e.added_on > c.snapshot_date THEN 'unknown_exchange'
       WHEN i.added_on IS NULL OR i.added_on > c.snapshot_date THEN 'unknown_industry'
       WHEN s.added_on IS NULL OR s.added_on > c.snapshot_date THEN 'unknown_sic' END AS reason
FROM cand c
LEFT JOIN exchanges e ON e.exchange_name = c.exchange
LEFT JOIN industries i ON i.industry_name = c.industry AND i.industry_sector = c.sector
LEFT JOIN sics s ON s.sic_id = TRY_CAST(c.sic AS INTEGER) AND regexp_matches(c.sic, '^[0-9]+$')""")

_frag("ranked_c", ("checked",), """
SELECT *, row_number() OVER (PARTITION BY ticker, isDelisted ORDER BY snapshot_date, id) AS rn
FROM checked WHERE reason IS NULL""")

_frag("companies", ("ranked_c",), """
SELECT id AS company_id, ticker AS company_ticket, isDelisted AS company_is_delisted, name AS company_name,
       exchange AS company_exchange_name, industry AS company_industry_name, sector AS company_industry_sector,
       code AS company_sic_id, category AS company_category, currency AS company_currency,
       location AS company_location, snapshot_date AS update_date
FROM ranked_c WHERE rn = 1""")

_frag("dim_companies", ("companies", "exchanges", "regions", "industries", "sics"), """
SELECT row_number() OVER (ORDER BY c.update_date, c.company_ticket, c.company_is_delisted) AS company_key,
       c.company_id AS listing_id, c.company_name, c.company_ticket, c.company_is_delisted, c.company_category,
       c.company_currency, c.company_location, c.company_exchange_name, r.region_name AS company_region_name,
       i.industry_name AS company_industry_name, i.industry_sector AS company_industry_sector,
       s.sic_industry AS company_sic_industry, s.sic_sector AS company_sic_sector,
       make_timestamptz(year(c.update_date), month(c.update_date), day(c.update_date), 0, 0, 0, 'UTC') AS company_time_stamp,
       c.update_date
FROM companies c
LEFT JOIN exchanges e ON e.exchange_name = c.company_exchange_name
LEFT JOIN regions r ON r.region_id = e.exchange_region_id
LEFT JOIN industries i ON i.industry_name = c.company_industry_name AND i.industry_sector = c.company_industry_sector
LEFT JOIN sics s ON s.sic_id = c.company_sic_id""")

CLEAN_LISTINGS = _with("SELECT * FROM clean_l", "clean_l")

LISTING_UNIVERSE = "SELECT * FROM listings WHERE exchange IN ('NYSE', 'NASDAQ') AND currency = 'USD'"

READ_LATEST_SNAPSHOT = "SELECT * FROM listings WHERE snapshot_date = (SELECT max(snapshot_date) FROM listings)"

LOAD_REGIONS = _with("SELECT region_id, region_name, region_local_open, region_local_close FROM regions", "regions")

LOAD_EXCHANGES = _with("SELECT exchange_id, exchange_name, exchange_region_id, region_name FROM exchanges", "exchanges")

LOAD_INDUSTRIES = _with("SELECT industry_id, industry_name, industry_sector FROM industries", "industries")

LOAD_SIC_INDUSTRIES = _with("SELECT sic_id, sic_industry, sic_sector FROM sics", "sics")

LOAD_COMPANIES = _with("SELECT * FROM companies", "companies")

MASTER_REJECTS = _with("""
SELECT snapshot_date, id, ticker, isDelisted, sic, reason FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT snapshot_date, id, ticker, isDelisted, sic, 'duplicate_key' FROM ranked_c WHERE rn > 1""", "checked", "ranked_c")

LOAD_DIM_COMPANIES = _with("SELECT * EXCLUDE (update_date) FROM dim_companies", "dim_companies")

COMPANY_VIEW = _with("""
SELECT company_key, company_name, company_time_stamp, company_ticket, company_is_delisted, company_exchange_name,
       company_industry_name, company_industry_sector, company_sic_industry, company_sic_sector
FROM dim_companies""", "dim_companies")

COMPANIES_CHANGED_ON = _with("""
SELECT company_id, company_ticket, company_is_delisted, company_name FROM companies
WHERE update_date = DATE '2025-03-10'""", "companies")

LISTINGS_BY_EXCHANGE = _with("""
SELECT company_region_name AS region_name, company_exchange_name AS exchange_name,
       company_is_delisted AS is_delisted, count(*) AS companies, count(DISTINCT company_ticket) AS tickers
FROM dim_companies GROUP BY ALL""", "dim_companies")

LISTING_KEY_CONFLICTS = _with("""
SELECT snapshot_date, ticker, isDelisted, count(*) AS rows, list_sort(list_distinct(list(id))) AS ids
FROM cand GROUP BY ALL HAVING count(*) > 1""", "cand")

LISTING_PROFILE = _with("""
SELECT l.snapshot_date, count(*) AS rows, count(DISTINCT id) AS distinct_ids, count(DISTINCT ticker) AS distinct_tickers,
       coalesce(max(c.n), 0) AS clean_rows, count(*) FILTER (WHERE isDelisted) AS delisted_rows
FROM listings l LEFT JOIN (SELECT snapshot_date, count(*) AS n FROM clean_l GROUP BY ALL) c USING (snapshot_date)
GROUP BY l.snapshot_date""", "clean_l")

COMPANY_RENAMES = f"""
WITH named AS (
  SELECT id, snapshot_date, name FROM (SELECT id, snapshot_date, {_nb('name')} FROM listings) WHERE name IS NOT NULL),
per_id AS (
  SELECT id, count(DISTINCT name) AS names, arg_min(name, (snapshot_date, name)) AS first_name,
         arg_min(name, (-(snapshot_date - DATE '1970-01-01'), name)) AS last_name
  FROM named GROUP BY id HAVING count(DISTINCT name) > 1),
tick AS (SELECT id, arg_min(ticker, (snapshot_date, ticker)) AS ticker FROM listings GROUP BY id),
chg AS (SELECT n.id, min(n.snapshot_date) AS changed_on FROM named n JOIN per_id p USING (id)
        WHERE n.name <> p.first_name GROUP BY n.id)
SELECT p.id, t.ticker, p.first_name, p.last_name, p.names, c.changed_on
FROM per_id p JOIN chg c USING (id) JOIN tick t USING (id)"""

# ------------------------------------------------------------------ candles and calendar
_frag("kept", (), """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, try_strptime(substr(time_published, 1, 8), '%Y%m%d')::DATE AS publish_date,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at,
           CASE fetch_window WHEN 'day' THEN 0 WHEN 'am' THEN 1 WHEN 'pm' THEN 2 ELSE 3 END,
           hash(title, time_published, summary, overall_sentiment_score, overall_sentiment_label, source)) AS rn
  FROM news_feed) WHERE rn = 1""")

_frag("dim_time", ("daily", "kept"), """
SELECT row_number() OVER (ORDER BY date) AS time_id, date, dayname(date) AS day_of_week, monthname(date) AS month,
       CAST(quarter(date) AS VARCHAR) AS quarter, CAST(year(date) AS INTEGER) AS year
FROM (SELECT trade_date AS date FROM daily UNION SELECT publish_date FROM kept) WHERE date IS NOT NULL""")

_frag("intervals", ("companies",), """
SELECT company_ticket, update_date AS valid_from,
       lead(update_date) OVER (PARTITION BY company_ticket ORDER BY update_date) AS valid_to, company_id
FROM (SELECT company_ticket, update_date, max(company_id) AS company_id FROM companies GROUP BY ALL)""")

_frag("candles", ("daily", "intervals", "dim_time"), """
SELECT row_number() OVER (ORDER BY d.trade_date, d.ticker) AS candle_id, d.ticker, d.trade_date, v.company_id,
       t.time_id AS candles_time_id, d.volume AS candle_volume, d.volume_weighted AS candle_volume_weighted,
       d.open AS candle_open, d.close AS candle_close, d.high AS candle_high, d.low AS candle_low,
       CAST(d.epoch_ms AS VARCHAR) AS candle_time_stamp, d.num_of_trades AS candle_num_of_trades,
       d.is_otc AS candle_is_otc
FROM daily d
JOIN intervals v ON v.company_ticket = d.ticker AND d.trade_date >= v.valid_from
                AND (v.valid_to IS NULL OR d.trade_date < v.valid_to)
JOIN dim_time t ON t.date = d.trade_date""")

_frag("returns", ("candles",), """
SELECT ticker, trade_date, company_id, candle_close AS close,
       lag(candle_close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_close,
       CASE WHEN lag(candle_close) OVER (PARTITION BY ticker ORDER BY trade_date) <> 0
            THEN candle_close / lag(candle_close) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 END AS day_return
FROM candles""")

LOAD_DIM_TIME = _with("SELECT * FROM dim_time", "dim_time")

LOAD_FACT_CANDLES = _with("SELECT * FROM candles", "candles")

CANDLES_VIEW = LOAD_FACT_CANDLES

LOAD_FACT_CANDLES_ALL_VERSIONS = _with("""
SELECT row_number() OVER (ORDER BY d.trade_date, d.ticker, c.company_id) AS candle_id, d.ticker, d.trade_date,
       c.company_id, d.volume AS candle_volume, d.volume_weighted AS candle_volume_weighted, d.open AS candle_open,
       d.close AS candle_close, d.high AS candle_high, d.low AS candle_low,
       CAST(d.epoch_ms AS VARCHAR) AS candle_time_stamp, d.num_of_trades AS candle_num_of_trades,
       d.is_otc AS candle_is_otc
FROM daily d JOIN companies c ON c.company_ticket = d.ticker""", "daily", "companies")

DAY_CANDLES_WITH_COMPANY = _with("""
SELECT k.ticker, k.trade_date, c.company_name, c.company_exchange_name AS exchange_name,
       c.company_industry_sector AS industry_sector, c.company_industry_name AS industry_name,
       k.candle_open AS open, k.candle_high AS high, k.candle_low AS low, k.candle_close AS close,
       k.candle_volume AS volume
FROM candles k JOIN companies c ON c.company_id = k.company_id WHERE k.trade_date = DATE '2025-03-12'""",
                                 "candles", "companies")

DAILY_RETURNS = _with("SELECT ticker, trade_date, close, prev_close, day_return FROM returns", "returns")

MOVING_AVERAGE_CLOSE = _with("""
SELECT ticker, trade_date,
       CAST(count(*) OVER w AS INTEGER) AS candles, avg(candle_close) OVER w AS avg_close,
       avg(CAST(candle_volume AS DOUBLE)) OVER w AS avg_volume
FROM candles WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)""",
                             "candles")

SECTOR_RETURNS_DAILY = _with("""
SELECT c.company_industry_sector AS sector, r.trade_date, count(*) AS tickers, avg(r.day_return) AS mean_return,
       min(r.day_return) AS min_return, max(r.day_return) AS max_return
FROM returns r JOIN companies c ON c.company_id = r.company_id WHERE r.day_return IS NOT NULL GROUP BY ALL""",
                             "returns", "companies")

DELISTING_EVENTS = _with("""
SELECT d.company_ticket AS ticker, l.company_id AS listed_id, d.company_id AS delisted_id, d.update_date AS delisted_on,
       (SELECT max(b.trade_date) FROM daily b WHERE b.ticker = d.company_ticket AND b.trade_date < d.update_date)
         AS last_trade_date
FROM companies d LEFT JOIN companies l ON l.company_ticket = d.company_ticket AND NOT l.company_is_delisted
WHERE d.company_is_delisted""", "companies", "daily")

# ------------------------------------------------------------------ news
_frag("dim_news", ("kept", "dim_time"), """
SELECT row_number() OVER (ORDER BY k.publish_date NULLS FIRST, k.url) AS new_id, k.url AS new_url,
       k.title AS new_title, k.time_published AS new_time_published, k.authors AS new_authors,
       k.summary AS new_summary, k.source AS new_source, k.overall_sentiment_score AS new_overall_sentiment_score,
       k.overall_sentiment_label AS new_overall_sentiment_label, k.publish_date, t.time_id AS news_time_id
FROM kept k LEFT JOIN dim_time t ON t.date = k.publish_date""")

_frag("topics", (), """
SELECT row_number() OVER (ORDER BY first_batch, topic_name) AS topic_id, topic_name FROM (
  SELECT topic_name, min(batch_date) AS first_batch FROM (
    SELECT batch_date, unnest(topics).topic AS topic_name FROM news_feed) WHERE topic_name IS NOT NULL GROUP BY ALL)""")

_frag("topic_elems", ("kept",), f"""
SELECT url, title, topic_name, rel AS new_topic_relevance_score FROM (
  SELECT *, row_number() OVER (PARTITION BY url, topic_name ORDER BY pos) AS rn FROM (
    SELECT url, title, e.topic AS topic_name, {_num('e.relevance_score')} AS rel, pos FROM (
      SELECT url, title, unnest(topics) AS e, generate_subscripts(topics, 1) AS pos FROM kept))
  WHERE topic_name IS NOT NULL AND rel IS NOT NULL) WHERE rn = 1""")

_frag("topic_bridge", ("topic_elems", "dim_news", "topics"), """
SELECT row_number() OVER (ORDER BY e.url, e.topic_name) AS new_topic_id, n.new_id AS new_topic_new_id,
       t.topic_id AS new_topic_topic_id, e.url, e.topic_name, e.new_topic_relevance_score
FROM topic_elems e JOIN dim_news n ON n.new_url = e.url JOIN topics t ON t.topic_name = e.topic_name""")

_frag("mentions", ("kept",), f"""
SELECT url, title, publish_date, ticker, rel AS new_company_relevance_score, score AS new_company_ticker_sentiment_score,
       label AS new_company_ticker_sentiment_label FROM (
  SELECT *, row_number() OVER (PARTITION BY url, ticker ORDER BY pos) AS rn FROM (
    SELECT url, title, publish_date, e.ticker AS ticker, {_num('e.relevance_score')} AS rel,
           {_num('e.ticker_sentiment_score')} AS score, e.ticker_sentiment_label AS label, pos FROM (
      SELECT url, title, publish_date, unnest(ticker_sentiment) AS e, generate_subscripts(ticker_sentiment, 1) AS pos
      FROM kept))
  WHERE ticker IS NOT NULL AND rel IS NOT NULL AND score IS NOT NULL) WHERE rn = 1""")

_frag("company_bridge", ("mentions", "intervals"), """
SELECT m.url, m.title, m.ticker, v.company_id, m.new_company_relevance_score, m.new_company_ticker_sentiment_score,
       m.new_company_ticker_sentiment_label, m.publish_date
FROM mentions m JOIN intervals v ON v.company_ticket = m.ticker AND m.publish_date >= v.valid_from
                                 AND (v.valid_to IS NULL OR m.publish_date < v.valid_to)""")

_frag("tsd", ("company_bridge",), """
SELECT ticker, publish_date, count(*) AS mentions, avg(new_company_ticker_sentiment_score) AS avg_sentiment,
       CASE WHEN sum(new_company_relevance_score) <> 0
            THEN sum(new_company_ticker_sentiment_score * new_company_relevance_score) / sum(new_company_relevance_score)
       END AS weighted_sentiment,
       count(*) FILTER (WHERE new_company_ticker_sentiment_label IN ('Bullish', 'Somewhat-Bullish')) AS bullish
FROM company_bridge GROUP BY ALL""")

LOAD_DIM_NEWS = _with("SELECT * FROM dim_news", "dim_news")

NEWS_VIEW = _with("""
SELECT new_id, new_title, new_url, new_time_published, new_overall_sentiment_score, new_overall_sentiment_label,
       news_time_id FROM dim_news""", "dim_news")

LOAD_DIM_TOPICS = _with("SELECT * FROM topics", "topics")

LOAD_FACT_NEWS_TOPICS = _with("SELECT * FROM topic_bridge", "topic_bridge")

LOAD_FACT_NEWS_TOPICS_BY_TITLE = _with("""
SELECT e.url AS source_url, n.new_url AS url, e.topic_name, e.new_topic_relevance_score
FROM topic_elems e JOIN dim_news n ON n.new_title = e.title""", "topic_elems", "dim_news")

LOAD_FACT_NEWS_COMPANIES = _with("""
SELECT row_number() OVER (ORDER BY url, ticker) AS new_company_id, url, ticker, company_id,
       new_company_relevance_score, new_company_ticker_sentiment_score, new_company_ticker_sentiment_label
FROM company_bridge""", "company_bridge")

LOAD_FACT_NEWS_COMPANIES_BY_TITLE = _with("""
SELECT b.url AS source_url, n.new_url AS url, b.ticker, b.company_id, b.new_company_relevance_score,
       b.new_company_ticker_sentiment_score, b.new_company_ticker_sentiment_label
FROM company_bridge b JOIN dim_news n ON n.new_title = b.title""", "company_bridge", "dim_news")

MERGE_NEWS_WINDOWS = """
SELECT batch_date, url, list_sort(list_distinct(list(fetch_window))) AS windows, count(*) AS fetches,
       arg_min(title, (fetched_at, CASE fetch_window WHEN 'day' THEN 0 WHEN 'am' THEN 1 WHEN 'pm' THEN 2 ELSE 3 END)) AS title,
       arg_min(time_published, (fetched_at, CASE fetch_window WHEN 'day' THEN 0 WHEN 'am' THEN 1 WHEN 'pm' THEN 2 ELSE 3 END)) AS time_published,
       arg_min(overall_sentiment_score, (fetched_at, CASE fetch_window WHEN 'day' THEN 0 WHEN 'am' THEN 1 WHEN 'pm' THEN 2 ELSE 3 END)) AS overall_sentiment_score
FROM news_feed GROUP BY batch_date, url"""

BATCH_TOPICS = """
SELECT batch_date, topic, count(DISTINCT url) AS articles FROM (
  SELECT batch_date, url, unnest(topics).topic AS topic FROM news_feed) WHERE topic IS NOT NULL GROUP BY ALL"""

_PUB_SECONDS = """(CASE WHEN regexp_matches(new_time_published, '^[0-9]{8}T[0-9]{4}([0-9]{2})?$')
   THEN epoch(try_strptime(CASE WHEN length(new_time_published) = 13 THEN new_time_published || '00'
                                ELSE new_time_published END, '%Y%m%dT%H%M%S')) END)"""

NEWS_IN_WINDOW = _with(f"""
SELECT new_url AS url, new_title AS title, new_time_published AS time_published FROM dim_news
WHERE floor({_PUB_SECONDS} / 60) - (DATE '2025-03-12' - DATE '1970-01-01') * 1440 BETWEEN 721 AND 1439""", "dim_news")

LATEST_NEWS = _with(f"""
SELECT CAST(row_number() OVER (ORDER BY {_PUB_SECONDS} DESC NULLS LAST, new_url) AS INTEGER) AS rank,
       new_url AS url, new_title AS title, new_time_published AS time_published
FROM dim_news ORDER BY rank LIMIT 1000""", "dim_news")

NEWS_REVISIONS = """
SELECT url,
  arg_min(overall_sentiment_score, (fetched_at, CASE fetch_window WHEN 'day' THEN 0 WHEN 'am' THEN 1 WHEN 'pm' THEN 2 ELSE 3 END,
          hash(title, time_published, summary, overall_sentiment_score, overall_sentiment_label, source))) AS first_score,
  arg_max(overall_sentiment_score, (fetched_at, CASE fetch_window WHEN 'day' THEN 0 WHEN 'am' THEN 1 WHEN 'pm' THEN 2 ELSE 3 END)) AS last_score,
  count(DISTINCT overall_sentiment_score) + max(CASE WHEN overall_sentiment_score IS NULL THEN 1 ELSE 0 END) AS scores,
  min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM news_feed GROUP BY url
HAVING count(DISTINCT overall_sentiment_score) + max(CASE WHEN overall_sentiment_score IS NULL THEN 1 ELSE 0 END) > 1"""

NEWS_COLUMN_CHECKS = _with(f"""
SELECT url, rules FROM (
  SELECT new_url AS url, list_filter([
    CASE WHEN new_title IS NULL THEN 'title_null' END,
    CASE WHEN new_time_published IS NULL THEN 'time_published_null' END,
    CASE WHEN length(new_time_published) <> 15 THEN 'time_published_length' END,
    CASE WHEN new_time_published IS NOT NULL AND NOT (length(new_time_published) = 15 AND {_PUB_SECONDS} IS NOT NULL)
         THEN 'time_published_format' END,
    CASE WHEN new_overall_sentiment_score IS NULL THEN 'score_null' END,
    CASE WHEN new_overall_sentiment_score < -1 OR new_overall_sentiment_score > 1 THEN 'score_range' END,
    CASE WHEN new_overall_sentiment_label IS NULL THEN 'label_null' END,
    CASE WHEN new_overall_sentiment_label NOT IN ('Bearish', 'Somewhat-Bearish', 'Neutral', 'Somewhat-Bullish', 'Bullish')
         THEN 'label_unknown' END
  ], lambda x: x IS NOT NULL) AS rules FROM dim_news) WHERE len(rules) > 0""", "dim_news")

UNRESOLVED_MENTIONS = _with("""
SELECT ticker, count(*) AS mentions, count(DISTINCT url) AS articles FROM (
  SELECT url, unnest(ticker_sentiment).ticker AS ticker FROM kept) m
WHERE ticker IS NULL OR ticker NOT IN (SELECT company_ticket FROM companies) GROUP BY ticker""", "kept", "companies")

TICKER_SENTIMENT_DAILY = _with("SELECT * FROM tsd", "tsd")

SECTOR_SENTIMENT_DAILY = _with("""
SELECT c.company_industry_sector AS sector, b.publish_date, count(*) AS mentions, count(DISTINCT b.url) AS articles,
       count(DISTINCT b.ticker) AS tickers, avg(b.new_company_ticker_sentiment_score) AS avg_sentiment
FROM company_bridge b JOIN companies c ON c.company_id = b.company_id GROUP BY ALL""", "company_bridge", "companies")

SENTIMENT_NEXT_RETURN = _with("""
SELECT s.ticker, s.publish_date, s.mentions, s.avg_sentiment, n.trade_date AS next_trade_date, n.day_return AS next_return
FROM tsd s LEFT JOIN LATERAL (
  SELECT r.trade_date, r.day_return FROM returns r WHERE r.ticker = s.ticker AND r.trade_date > s.publish_date
  ORDER BY r.trade_date LIMIT 1) n ON true""", "tsd", "returns")

TOPIC_DAILY_ACTIVITY = _with("""
SELECT b.topic_name, n.publish_date, count(*) AS articles, avg(b.new_topic_relevance_score) AS avg_relevance,
       avg(n.new_overall_sentiment_score) AS avg_article_sentiment
FROM topic_bridge b JOIN dim_news n ON n.new_url = b.url GROUP BY ALL""", "topic_bridge", "dim_news")

TOP_MENTIONED_TICKERS = _with("""
SELECT publish_date, CAST(rank AS INTEGER) AS rank, ticker, mentions FROM (
  SELECT publish_date, ticker, mentions,
         row_number() OVER (PARTITION BY publish_date ORDER BY mentions DESC, ticker) AS rank FROM tsd)
WHERE rank <= 10""", "tsd")

SOURCE_DAILY_ACTIVITY = _with("""
SELECT source, publish_date, count(*) AS articles, avg(overall_sentiment_score) AS avg_sentiment,
       avg(CASE WHEN overall_sentiment_label IN ('Bullish', 'Somewhat-Bullish') THEN 1.0 ELSE 0.0 END) AS bullish_share,
       sum(coalesce(len(ticker_sentiment), 0)) AS mentions
FROM kept GROUP BY ALL""", "kept")

SENTIMENT_LABEL_MIX = _with("""
SELECT publish_date, new_overall_sentiment_label AS label, count(*) AS articles,
       count(*) / sum(count(*)) OVER (PARTITION BY publish_date) AS share
FROM dim_news GROUP BY publish_date, new_overall_sentiment_label""", "dim_news")

LATE_ARRIVALS = """
SELECT feed, date, count(*) AS rows, count(*) FILTER (WHERE lag > 1) AS late_rows, CAST(max(lag) AS INTEGER) AS max_lag
FROM (
  SELECT 'bars' AS feed, request_date AS date,
         CAST(DATE '1970-01-01' + CAST(floor(epoch(fetched_at) / 86400) AS INTEGER) - request_date AS INTEGER) AS lag
  FROM bar_responses
  UNION ALL
  SELECT 'news', try_strptime(substr(time_published, 1, 8), '%Y%m%d')::DATE AS d,
         CAST(batch_date - try_strptime(substr(time_published, 1, 8), '%Y%m%d')::DATE AS INTEGER)
  FROM news_feed)
GROUP BY ALL"""

TABLE_COUNTS = _with("""
SELECT 'dim_time' AS table_name, (SELECT count(*) FROM dim_time) AS rows
UNION ALL SELECT 'dim_companies', (SELECT count(*) FROM dim_companies)
UNION ALL SELECT 'dim_topics', (SELECT count(*) FROM topics)
UNION ALL SELECT 'dim_news', (SELECT count(*) FROM dim_news)
UNION ALL SELECT 'fact_candles', (SELECT count(*) FROM candles)
UNION ALL SELECT 'fact_news_companies', (SELECT count(*) FROM company_bridge)
UNION ALL SELECT 'fact_news_topics', (SELECT count(*) FROM topic_bridge)""",
                     "dim_time", "dim_companies", "topics", "dim_news", "candles", "company_bridge", "topic_bridge")

# ------------------------------------------------------------------ jobs that store tables
LAND_NEWS_BY_BATCH = """
SELECT batch_date, count(*) AS rows, count(DISTINCT url) AS urls FROM news_feed GROUP BY batch_date"""

PUBLISH_DAILY_BARS = _with("""
SELECT ticker, trade_date, volume, volume_weighted, open, close, high, low, num_of_trades, is_otc FROM daily""",
                           "daily")

INGEST_NEW_BAR_FILES = "SELECT response_id, request_date, page, fetched_at, status_code, body FROM bar_responses"

STREAM_CANDLES = _with("""
SELECT ticker, trade_date, company_id, candle_volume, candle_volume_weighted, candle_open, candle_close, candle_high,
       candle_low, candle_time_stamp, candle_num_of_trades, candle_is_otc FROM candles""", "candles")

STREAM_NEWS = _with("""
SELECT url, ticker, company_id, new_company_relevance_score, new_company_ticker_sentiment_score,
       new_company_ticker_sentiment_label FROM company_bridge""", "company_bridge")

BUILD_MASTER_DATA = _with("""
SELECT 'regions' AS "table", (SELECT count(*) FROM regions) AS rows
UNION ALL SELECT 'exchanges', (SELECT count(*) FROM exchanges)
UNION ALL SELECT 'industries', (SELECT count(*) FROM industries)
UNION ALL SELECT 'sic_industries', (SELECT count(*) FROM sics)
UNION ALL SELECT 'companies', (SELECT count(*) FROM companies)""", "regions", "exchanges", "industries", "sics", "companies")

BUILD_WAREHOUSE = _with("""
SELECT 'dim_time' AS "table", (SELECT count(*) FROM dim_time) AS rows
UNION ALL SELECT 'dim_companies', (SELECT count(*) FROM dim_companies)
UNION ALL SELECT 'dim_topics', (SELECT count(*) FROM topics)
UNION ALL SELECT 'dim_news', (SELECT count(*) FROM dim_news)
UNION ALL SELECT 'fact_candles', (SELECT count(*) FROM candles)
UNION ALL SELECT 'fact_news_companies', (SELECT count(*) FROM company_bridge)
UNION ALL SELECT 'fact_news_topics', (SELECT count(*) FROM topic_bridge)""",
                        "dim_time", "dim_companies", "topics", "dim_news", "candles", "company_bridge", "topic_bridge")

FULL_REFRESH = _with("""
SELECT "table", rows, CASE WHEN rows > 0 THEN 1 END AS min_key, CASE WHEN rows > 0 THEN rows END AS max_key FROM (
  SELECT 'regions' AS "table", (SELECT count(*) FROM regions) AS rows
  UNION ALL SELECT 'exchanges', (SELECT count(*) FROM exchanges)
  UNION ALL SELECT 'industries', (SELECT count(*) FROM industries)
  UNION ALL SELECT 'dim_time', (SELECT count(*) FROM dim_time)
  UNION ALL SELECT 'dim_companies', (SELECT count(*) FROM dim_companies)
  UNION ALL SELECT 'dim_topics', (SELECT count(*) FROM topics)
  UNION ALL SELECT 'dim_news', (SELECT count(*) FROM dim_news)
  UNION ALL SELECT 'fact_candles', (SELECT count(*) FROM candles)
  UNION ALL SELECT 'fact_news_companies', (SELECT count(*) FROM company_bridge)
  UNION ALL SELECT 'fact_news_topics', (SELECT count(*) FROM topic_bridge))""",
                     "regions", "exchanges", "industries", "dim_time", "dim_companies", "topics", "dim_news",
                     "candles", "company_bridge", "topic_bridge")

EXPORT_DASHBOARD_CSV = _with("""
SELECT 'dim_time' AS view, (SELECT count(*) FROM dim_time) AS rows,
       'date,day_of_week,month,quarter,time_id,year' AS header
UNION ALL SELECT 'dim_companies', (SELECT count(*) FROM dim_companies),
       'company_exchange_name,company_industry_name,company_industry_sector,company_is_delisted,company_key,'
       || 'company_name,company_sic_industry,company_sic_sector,company_ticket,company_time_stamp'
UNION ALL SELECT 'dim_topics', (SELECT count(*) FROM topics), 'topic_id,topic_name'
UNION ALL SELECT 'dim_news', (SELECT count(*) FROM dim_news),
       'new_id,new_overall_sentiment_label,new_overall_sentiment_score,new_time_published,new_title,new_url,news_time_id'
UNION ALL SELECT 'fact_candles', (SELECT count(*) FROM candles),
       'candle_close,candle_high,candle_id,candle_is_otc,candle_low,candle_num_of_trades,candle_open,'
       || 'candle_time_stamp,candle_volume,candle_volume_weighted,candles_time_id,company_id,ticker,trade_date'
UNION ALL SELECT 'fact_news_companies', (SELECT count(*) FROM company_bridge),
       'company_id,new_company_id,new_company_relevance_score,new_company_ticker_sentiment_label,'
       || 'new_company_ticker_sentiment_score,ticker,url'
UNION ALL SELECT 'fact_news_topics', (SELECT count(*) FROM topic_bridge),
       'new_topic_id,new_topic_new_id,new_topic_relevance_score,new_topic_topic_id,topic_name,url'""",
                             "dim_time", "dim_companies", "topics", "dim_news", "candles", "company_bridge",
                             "topic_bridge")

_SNAP = "DATE '2025-03-10'"

SNAPSHOT_CLEAN_ENTITIES = f"""
SELECT 'regions' AS entity, (SELECT count(*) FROM (
  SELECT DISTINCT * FROM (SELECT {_nb('region')}, {_nb('local_open')}, {_nb('local_close')} FROM markets
                          WHERE snapshot_date = {_SNAP})
  WHERE region IS NOT NULL AND local_open IS NOT NULL AND local_close IS NOT NULL)) AS rows
UNION ALL SELECT 'exchanges', (SELECT count(*) FROM (
  SELECT DISTINCT * FROM (SELECT {_nb('region')}, {_nb('x')} FROM (
    SELECT region, unnest(string_split(primary_exchanges, ', ')) AS x FROM markets
    WHERE snapshot_date = {_SNAP} AND primary_exchanges IS NOT NULL))
  WHERE region IS NOT NULL AND x IS NOT NULL))
UNION ALL SELECT 'industries', (SELECT count(*) FROM (
  SELECT DISTINCT * FROM (SELECT {_nb('industry')}, {_nb('sector')} FROM listings WHERE snapshot_date = {_SNAP})
  WHERE industry IS NOT NULL AND sector IS NOT NULL))
UNION ALL SELECT 'sic_industries', (SELECT count(*) FROM (
  SELECT DISTINCT TRY_CAST(sic AS INTEGER), sicIndustry, sicSector FROM (
    SELECT {_nb('sic')}, {_nb('sicIndustry')}, {_nb('sicSector')} FROM listings WHERE snapshot_date = {_SNAP})
  WHERE sic IS NOT NULL AND sicIndustry IS NOT NULL AND sicSector IS NOT NULL AND regexp_matches(sic, '^[0-9]+$')
    AND TRY_CAST(sic AS INTEGER) IS NOT NULL))
UNION ALL SELECT 'companies', (SELECT count(*) FROM ({_F["cand"][1]}) WHERE snapshot_date = {_SNAP})"""

WEEKLY_CANDLES = _with("""
SELECT ticker, CAST(date_trunc('week', trade_date) AS DATE) AS week_start, CAST(count(*) AS INTEGER) AS candles,
       arg_min(candle_open, trade_date) AS open, max(candle_high) AS high, min(candle_low) AS low,
       arg_max(candle_close, trade_date) AS close, sum(candle_volume) AS volume,
       CASE WHEN sum(candle_volume) <> 0
            THEN sum(candle_volume_weighted * candle_volume) / sum(candle_volume) END AS vwap
FROM candles GROUP BY ALL""", "candles")

# ------------------------------------------------------------------ history, risk and coverage
_STATE = "(name, exchange, isDelisted, category, sector, industry, sic, currency, location)"

COMPANY_HISTORY = _with(f"""
, seen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, ticker ORDER BY id) AS rn FROM clean_l) WHERE rn = 1),
begins AS (
  SELECT * FROM (
    SELECT *, lag({_STATE}) OVER (PARTITION BY ticker ORDER BY snapshot_date) AS before FROM seen)
  WHERE before IS DISTINCT FROM {_STATE})
SELECT ticker, CAST(row_number() OVER w AS INTEGER) AS version, snapshot_date AS valid_from,
       lead(snapshot_date) OVER w AS valid_to, name, exchange, isDelisted, category, sector, industry, sic, currency, location
FROM begins WINDOW w AS (PARTITION BY ticker ORDER BY snapshot_date)""", "clean_l").replace(")\n\n, seen", "),\nseen")

_frag("seconds", ("kept",), """
SELECT url, summary, CASE WHEN regexp_full_match(time_published, '[0-9]{8}T[0-9]{4}([0-9]{2})?') THEN
  epoch(coalesce(try_strptime(time_published, '%Y%m%dT%H%M%S'), try_strptime(time_published, '%Y%m%dT%H%M'))) END AS second
FROM kept""")

_frag("run_sets", ("seconds",), r"""
SELECT url, rank, list_distinct(list_transform(range(greatest(len(w) - 4, 1)), lambda i: array_to_string(w[i + 1:i + 5], ' '))) AS runs
FROM (SELECT url, row_number() OVER (ORDER BY second IS NULL, second, url) AS rank,
             list_filter(regexp_split_to_array(lower(summary), '[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+'), lambda x: x <> '') AS w
      FROM seconds WHERE summary IS NOT NULL) WHERE len(w) > 0""")

ARTICLE_REPRINTS = _with("""
SELECT url, arg_min(original_url, other) AS original_url, arg_min(similarity, other) AS similarity FROM (
  SELECT a.url, b.url AS original_url, b.rank AS other,
         len(list_intersect(a.runs, b.runs)) AS n, n / (len(a.runs) + len(b.runs) - n) AS similarity
  FROM run_sets a JOIN run_sets b ON b.rank < a.rank AND least(len(a.runs), len(b.runs)) >= 0.79 * greatest(len(a.runs), len(b.runs)))
WHERE similarity >= 0.8 GROUP BY url""", "run_sets")

RELATED_COMPANIES = _with("""
SELECT ticker, CAST(rank AS INTEGER) AS rank, related_ticker, shared_articles, overlap FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY overlap DESC, related_ticker) AS rank FROM (
    SELECT p.ticker, p.related_ticker, n AS shared_articles, n / (a.m + b.m - n) AS overlap FROM (
      SELECT a.ticker, b.ticker AS related_ticker, count(*) AS n
      FROM company_bridge a JOIN company_bridge b ON a.url = b.url AND a.ticker <> b.ticker GROUP BY ALL) p
    JOIN (SELECT ticker, count(*) AS m FROM company_bridge GROUP BY ALL) a ON a.ticker = p.ticker
    JOIN (SELECT ticker, count(*) AS m FROM company_bridge GROUP BY ALL) b ON b.ticker = p.related_ticker))
WHERE rank <= 10""", "company_bridge")

TOPIC_EVENT_RETURNS = _with("""
, excess AS (
  SELECT ticker, trade_date, day_return - avg(day_return) OVER (PARTITION BY trade_date) AS x,
         row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS pos FROM returns),
events AS (
  SELECT b.url, b.ticker, t.topic_name,
         (SELECT min(e.pos) FROM excess e WHERE e.ticker = b.ticker AND e.trade_date >= b.publish_date) AS day0
  FROM company_bridge b JOIN topic_elems t ON t.url = b.url)
SELECT topic_name, CAST(pos - day0 AS INTEGER) AS day_offset, count(*) AS events, avg(x) AS mean_excess
FROM events e JOIN excess x ON x.ticker = e.ticker AND x.pos BETWEEN day0 - 1 AND day0 + 3
WHERE x IS NOT NULL GROUP BY ALL""", "returns", "company_bridge", "topic_elems").replace(")\n\n, excess", "),\nexcess")

_frag("calendar", ("candles",), """
SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no FROM (SELECT DISTINCT trade_date FROM candles)""")

MISSING_CANDLES = _with("""
SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS days FROM (
  SELECT v.company_ticket AS ticker, t.trade_date,
         t.day_no - row_number() OVER (PARTITION BY v.company_ticket ORDER BY t.day_no) AS run
  FROM intervals v JOIN companies c ON c.company_id = v.company_id AND NOT c.company_is_delisted
  JOIN calendar t ON t.trade_date >= v.valid_from AND (v.valid_to IS NULL OR t.trade_date < v.valid_to)
  WHERE NOT EXISTS (SELECT 1 FROM candles k WHERE k.ticker = v.company_ticket AND k.trade_date = t.trade_date))
GROUP BY ticker, run""", "calendar", "intervals", "companies", "candles")

TICKER_RISK = _with("""
, known AS (
  SELECT *, avg(day_return) OVER (PARTITION BY trade_date) AS market FROM returns WHERE day_return IS NOT NULL),
falls AS (
  SELECT ticker, close, max(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS peak FROM returns)
SELECT k.ticker, count(*) AS returns, stddev_samp(day_return) AS volatility,
       CASE WHEN min(market) < max(market) THEN covar_pop(day_return, market) / var_pop(market) END AS beta,
       (SELECT coalesce(max(1 - f.close / f.peak), 0.0) FROM falls f WHERE f.ticker = k.ticker AND f.peak > 0) AS max_drawdown
FROM known k GROUP BY k.ticker HAVING count(*) > 1""", "returns").replace(")\n\n, known", "),\nknown")

COMPANY_DAY_MART = _with("""
SELECT ticker, date, c.company_name, c.company_exchange_name AS exchange_name, c.company_industry_sector AS industry_sector,
       close, volume, day_return, coalesce(mentions, 0) AS mentions, avg_sentiment
FROM (SELECT coalesce(r.ticker, s.ticker) AS ticker, coalesce(r.trade_date, s.publish_date) AS date, r.close,
             k.candle_volume AS volume, r.day_return, s.mentions, s.avg_sentiment
      FROM returns r JOIN candles k USING (ticker, trade_date)
      FULL JOIN tsd s ON s.ticker = r.ticker AND s.publish_date = r.trade_date) d
JOIN intervals v ON v.company_ticket = d.ticker AND d.date >= v.valid_from AND (v.valid_to IS NULL OR d.date < v.valid_to)
JOIN companies c ON c.company_id = v.company_id""", "returns", "candles", "tsd", "intervals", "companies")

NEWS_BURSTS = _with("""
SELECT ticker, make_timestamptz(CAST(min(second) * 1000000 AS BIGINT)) AS burst_start,
       make_timestamptz(CAST(max(second) * 1000000 AS BIGINT)) AS burst_end, count(*) AS articles, avg(score) AS avg_sentiment
FROM (SELECT *, sum(begins) OVER (PARTITION BY ticker ORDER BY second, url) AS chain FROM (
  SELECT b.ticker, b.url, s.second, b.new_company_ticker_sentiment_score AS score,
         CASE WHEN s.second - lag(s.second) OVER (PARTITION BY b.ticker ORDER BY s.second, b.url) < 7200 THEN 0 ELSE 1 END AS begins
  FROM company_bridge b JOIN seconds s ON s.url = b.url AND s.second IS NOT NULL))
GROUP BY ticker, chain HAVING count(*) >= 3""", "company_bridge", "seconds")

STREAM_BAR_GAPS = _with("""
, days AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no FROM (SELECT DISTINCT trade_date FROM daily)),
bars AS (
  SELECT ticker, trade_date, day_no, lead(trade_date) OVER w AS resumed_on,
         coalesce(lead(day_no) OVER w, (SELECT max(day_no) + 1 FROM days)) AS next_no
  FROM daily JOIN days USING (trade_date) WINDOW w AS (PARTITION BY ticker ORDER BY day_no))
SELECT ticker, b.trade_date AS last_bar, d.trade_date AS gap_start, next_no - b.day_no - 1 AS days, resumed_on
FROM bars b JOIN days d ON d.day_no = b.day_no + 1 WHERE next_no > b.day_no + 1""", "daily").replace(")\n\n, days", "),\ndays")

_frag("next_returns", ("tsd", "returns"), """
SELECT s.ticker, s.publish_date, s.avg_sentiment, r.trade_date, r.day_return AS r
FROM tsd s JOIN returns r ON r.ticker = s.ticker AND r.trade_date =
  (SELECT min(n.trade_date) FROM returns n WHERE n.ticker = s.ticker AND n.trade_date > s.publish_date)
WHERE r.day_return IS NOT NULL""")

SENTIMENT_BACKTEST = _with("""
SELECT *, product(1 + spread) OVER (ORDER BY trade_date) AS equity FROM (
  SELECT trade_date, tickers, held, avg(r) FILTER (WHERE place > tickers - held) AS long_return,
         avg(r) FILTER (WHERE place <= held) AS short_return, long_return - short_return AS spread
  FROM (SELECT trade_date, r, count(*) OVER (PARTITION BY trade_date) AS tickers, tickers // 5 AS held,
               row_number() OVER (PARTITION BY trade_date ORDER BY round(avg_sentiment, 9), ticker) AS place
        FROM (SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY publish_date DESC) AS rn FROM next_returns)
        WHERE rn = 1)
  WHERE held > 0 GROUP BY trade_date, tickers, held)""", "next_returns")

_frag("known_bars", ("returns", "parsed"), """
SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY date DESC) AS back FROM (
  SELECT r.ticker, r.trade_date, p.trade_date AS date, p.close,
         row_number() OVER (PARTITION BY r.ticker, r.trade_date, p.trade_date
                            ORDER BY p.fetched_at DESC, p.response_id DESC, p.pos DESC) AS copy
  FROM returns r JOIN parsed p ON p.ticker = r.ticker AND p.trade_date < r.trade_date
                              AND epoch(p.fetched_at) < epoch(r.trade_date) + 43200) WHERE copy = 1""")

_frag("known_news", ("returns", "company_bridge", "kept"), """
SELECT r.ticker, r.trade_date, count(*) AS mentions, avg(b.new_company_ticker_sentiment_score) AS avg_sentiment
FROM returns r JOIN company_bridge b ON b.ticker = r.ticker AND r.trade_date - b.publish_date BETWEEN 1 AND 7
JOIN kept k ON k.url = b.url AND epoch(k.fetched_at) < epoch(r.trade_date) + 43200 GROUP BY ALL""")

POINT_IN_TIME_FEATURES = _with("""
SELECT r.ticker, r.trade_date, a.date AS last_date, a.close AS last_close,
       CASE WHEN b.close <> 0 THEN a.close / b.close - 1 END AS last_return,
       coalesce(n.mentions, 0) AS mentions, n.avg_sentiment, r.day_return
FROM returns r LEFT JOIN known_bars a ON a.ticker = r.ticker AND a.trade_date = r.trade_date AND a.back = 1
LEFT JOIN known_bars b ON b.ticker = r.ticker AND b.trade_date = r.trade_date AND b.back = 2
LEFT JOIN known_news n ON n.ticker = r.ticker AND n.trade_date = r.trade_date""", "returns", "known_bars", "known_news")
