"""DuckDB SQL equivalents of the bond analyses, run against views named after the raw tables."""

from macrotide.functions.sql import day, parse_bounded_int, number, strip_whitespace
from macrotide.plans.labour.sql import AREA_WINDOW, INDICATORS_CTE
from macrotide.sources.datasets import (
    BOND_DATASETS,
    BOND_FIELDS,
    BOND_MEASURES,
    TRADE_MEASURES,
)

TRADE_COLUMNS_SQL = ", ".join(TRADE_MEASURES)
TYPED_MEASURES_SQL = ", ".join(f"{number(name)} AS {name}" for name in BOND_MEASURES)

TYPED_CTE = f"""
typed AS (
    SELECT seq, market_id, dataset, tenure, {day("trading_date")} AS trading_date,
           CASE WHEN regexp_full_match(tenure[:-2], '[0-9]{{1,4}}')
                THEN try_cast(tenure[:-2] AS INT) END AS tenure_years,
           {parse_bounded_int("maturity_month", 1, 12)} AS maturity_month,
           {parse_bounded_int("maturity_year", 1, 9999)} AS maturity_year,
           {TYPED_MEASURES_SQL}
    FROM bond_records
)"""

TRADES_CTE = f"""{TYPED_CTE},
trades AS (
    SELECT *,
           (maturity_year - year(trading_date) + (maturity_month >= month(trading_date))::INT)::INT
               AS remaining_annual_payments,
           (12 * (maturity_year - year(trading_date)) + maturity_month - month(trading_date))::INT
               AS remaining_months
    FROM typed
    WHERE dataset IN ('investment_issues', 'government_securities')
      AND tra_yie_close IS DISTINCT FROM 0
), issues AS (FROM trades WHERE dataset = 'investment_issues')"""

QUOTES_CTE = f"""{TYPED_CTE},
quotes AS (
    FROM typed WHERE tenure IS NOT NULL AND trading_date IS NOT NULL AND tra_yie_close <> 0
    QUALIFY seq = max(seq) OVER (PARTITION BY market_id, dataset, tenure, trading_date)
)"""

_SERIES_WINDOW = (
    "series AS (PARTITION BY market_id, dataset, tenure ORDER BY trading_date)"
)

_MOVES_CTE = f"""{QUOTES_CTE},
moves AS (
    SELECT *, lag(trading_date) OVER series AS previous_date,
           tra_yie_close - lag(tra_yie_close) OVER series AS change
    FROM quotes WINDOW {_SERIES_WINDOW}
)"""

CURVES_CTE = f"""{QUOTES_CTE},
curves AS (
    SELECT market_id, dataset, trading_date,
           max(tra_yie_close) FILTER (tenure = '3Y') AS y3,
           max(tra_yie_close) FILTER (tenure = '5Y') AS y5,
           max(tra_yie_close) FILTER (tenure = '7Y') AS y7,
           max(tra_yie_close) FILTER (tenure = '10Y') AS y10
    FROM quotes WHERE tenure IN ('3Y', '5Y', '7Y', '10Y') GROUP BY ALL
)"""

_QUARTERS_CTE = f"""{TRADES_CTE},
quarters AS (
    SELECT market_id, tenure, date_trunc('quarter', trading_date)::DATE AS quarter,
           ((year(trading_date) - 1970) * 4 + quarter(trading_date) - 1)::INT AS quarter_no,
           tenure_years, min(trading_date) AS first_trading_date,
           coalesce(sum(tot_vol), 0) AS volume
    FROM issues WHERE tenure IS NOT NULL AND trading_date IS NOT NULL GROUP BY ALL
)"""

RESUME_DATES_CTE = f"""
resume AS (
    SELECT market_id,
           CASE WHEN count(DISTINCT dataset) FILTER (
                    stored_day IS NOT NULL AND dataset IN {BOND_DATASETS}
                ) = 3 THEN max(stored_day) ELSE DATE '2006-09-28' END AS resume_date
    FROM (
        SELECT market_id, dataset, {day("trading_date")} AS stored_day FROM bond_records
        UNION ALL SELECT market_id, NULL, NULL FROM bond_responses
    ) GROUP BY market_id
)"""

_DECODED_CTE = """
documents AS (
    SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END::JSON AS document
    FROM bond_responses
), decoded AS (
    SELECT *, document ->> '$.meta.last_updated' AS last_updated,
           CASE WHEN json_type(document, '$.data') = 'OBJECT' THEN document -> '$.data' END AS data,
           json_array_length(document, '$.data.government_securities')::INT AS securities_count
    FROM documents
)"""

RESPONSE_FIELDS_CTE = f"""{_DECODED_CTE},
lists AS (
    SELECT response_id, each.key AS dataset, each.value AS list
    FROM decoded, json_each(data) AS each WHERE each.type = 'ARRAY'
), sent AS (
    SELECT response_id, dataset, each.key::INT + 1 AS record_no,
           CASE WHEN each.type = 'OBJECT' THEN each.value END AS record
    FROM lists, json_each(list) AS each
), fields AS (
    SELECT response_id, dataset, record_no, {strip_whitespace("each.key")} AS field,
           {strip_whitespace("(each.value ->> '$')")} AS value
    FROM sent, json_each(record) AS each
    QUALIFY each.id = max(each.id) OVER (PARTITION BY response_id, dataset, record_no, field)
)"""

_PIVOTED_FIELDS = ", ".join(
    f"max(value) FILTER (field = '{name}') AS {name}" for name in BOND_FIELDS
)

RESPONSE_RECORDS_CTE = f"""{RESPONSE_FIELDS_CTE},
sent_records AS (
    SELECT response_id, market_id, request_date, fetched_at, last_updated, dataset, record_no,
           {_PIVOTED_FIELDS}
    FROM sent JOIN decoded USING (response_id)
    LEFT JOIN fields USING (response_id, dataset, record_no)
    WHERE securities_count > 0 AND dataset IN {BOND_DATASETS} GROUP BY ALL
)"""

DECODED_RESPONSES = f"""
WITH {_DECODED_CTE}
SELECT response_id, coalesce(status, 400) AS status,
       coalesce(json_type(document) = 'OBJECT', false) AS is_json, last_updated,
       len(json_keys(data))::INT AS dataset_count,
       CASE WHEN data IS NOT NULL
            THEN coalesce(list_sum(json_array_length(data, '$.*')), 0) END::INT
           AS record_count,
       securities_count
FROM decoded
"""

ORDERED_RESPONSES = f"""
WITH {RESPONSE_RECORDS_CTE}
SELECT response_id, market_id, trading_date, last_updated,
       row_number() OVER (PARTITION BY market_id ORDER BY trading_date, last_updated, response_id)
           AS position
FROM sent_records WHERE dataset = 'government_securities' AND record_no = 1
"""

RESPONSE_FIELDS = (
    f"WITH {RESPONSE_FIELDS_CTE} SELECT * FROM fields WHERE dataset IN {BOND_DATASETS}"
)

FIELD_DRIFT = f"""
WITH {RESPONSE_FIELDS_CTE}
SELECT dataset, field, count(*) AS records,
       count(*) FILTER (value IS NULL OR value = '') AS empty_values,
       count(*) / (SELECT count(*) FROM sent WHERE sent.dataset = fields.dataset) AS share,
       min(request_date) AS first_seen, max(request_date) AS last_seen,
       field IN {BOND_FIELDS} AS declared
FROM fields JOIN bond_responses USING (response_id) GROUP BY dataset, field
"""

DAYS_DUE = f"""
WITH {RESUME_DATES_CTE}, due AS (
    SELECT *, unnest(generate_series(resume_date, DATE '2025-06-20', INTERVAL 1 DAY))::DATE AS day
    FROM resume
)
SELECT due.market_id, day, resume_date, year(day)::INT AS year,
       (DATE '2025-06-20' - day + 1)::INT AS position, count(response_id) AS answers
FROM due LEFT JOIN bond_responses r
  ON r.market_id = due.market_id AND request_date = day AND status = 200
GROUP BY ALL
"""

INVALID_FIELDS = f"""
WITH cells AS (
    UNPIVOT (SELECT * EXCLUDE (market_id, dataset, tenure) FROM bond_records)
    ON COLUMNS(* EXCLUDE (seq)) INTO NAME field VALUE value
)
SELECT seq, field, value,
       CASE WHEN field = 'trading_date' THEN 'date' WHEN field LIKE 'maturity%' THEN 'integer'
            ELSE 'number' END AS expected
FROM cells
WHERE CASE expected WHEN 'date' THEN {day("value")} IS NULL
                    WHEN 'integer' THEN {parse_bounded_int("value")} IS NULL
                    ELSE {number("value")} IS NULL AND value <> 'NaN' END
"""

VALID_TYPED_RECORDS = f"""
SELECT seq, market_id, dataset, {day("trading_date")} AS trading_date, tenure,
       {parse_bounded_int("maturity_month")} AS maturity_month, {parse_bounded_int("maturity_year")} AS maturity_year,
       {TYPED_MEASURES_SQL}
FROM bond_records WHERE seq NOT IN (SELECT seq FROM ({INVALID_FIELDS}))
"""

HISTORY_GAPS = f"""
WITH {TYPED_CTE}, stretches AS (
    SELECT market_id, dataset, lag(trading_date) OVER history + 1 AS first_day,
           trading_date - 1 AS last_day
    FROM typed WINDOW history AS (PARTITION BY market_id, dataset ORDER BY trading_date)
)
SELECT *, len([
           d FOR d IN generate_series(first_day, last_day, INTERVAL 1 DAY) IF isodow(d) <= 5
       ])::INT AS weekdays
FROM stretches WHERE weekdays > 0
"""

_CONTENT_FIELDS = BOND_FIELDS[2:]
_NORMALIZED_FIELDS = ", ".join(
    f"coalesce(({number(name)} + 0.0)::VARCHAR, '#' || {name})"
    for name in _CONTENT_FIELDS
)

QUOTE_REVISIONS = f"""
SELECT market_id, dataset, tenure, trading_date, count(*) AS row_count,
       count(DISTINCT [{", ".join(_CONTENT_FIELDS)}]) AS versions,
       CASE WHEN versions = 1 THEN 'repeated' WHEN count(DISTINCT [{_NORMALIZED_FIELDS}]) = 1
            THEN 'respelled' ELSE 'revised' END AS kind,
       first(tra_yie_close ORDER BY seq) AS first_close,
       last(tra_yie_close ORDER BY seq) AS last_close
FROM bond_records WHERE tenure IS NOT NULL AND trading_date IS NOT NULL
GROUP BY market_id, dataset, tenure, trading_date HAVING count(*) > 1
"""

RECONCILED_CHANGES = f"""
WITH {_MOVES_CTE}
SELECT market_id, dataset, tenure, trading_date, previous_date, round(change, 9) AS computed,
       daily_change AS reported,
       CASE WHEN computed IS NULL OR reported IS NULL THEN 'unknown'
            WHEN round(abs(computed - reported), 9) <= 0.005 THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM moves
"""

TENURES_FIRST_SEEN = """
SELECT market_id, dataset, tenure, min(seq) AS first_seq, count(*) AS row_count,
       row_number() OVER (PARTITION BY market_id, dataset ORDER BY min(seq))::INT AS position
FROM bond_records GROUP BY market_id, dataset, tenure
"""

STAMPED_PROVENANCE = """
SELECT market_id, dataset, source_no::INT AS source_no, source.name AS name, source.url AS url,
       CASE source_no WHEN 1 THEN '2025-06-20' ELSE source.date_collected END AS date_collected,
       CASE source_no WHEN 1 THEN 'Data from 2006-09-29 to 2025-06-20'
            ELSE source.notes END AS notes
FROM (SELECT DISTINCT market_id, dataset FROM bond_records)
JOIN (
    SELECT dataset, unnest(data_sources) AS source,
           generate_subscripts(data_sources, 1) AS source_no
    FROM bond_sources
) USING (dataset)
"""

NUMBERED_TRADES = f"""
WITH {TRADES_CTE}
SELECT seq, dataset, market_id, trading_date, tenure, tenure_years, tra_yie_close,
       row_number() OVER (PARTITION BY dataset ORDER BY trading_date, tenure_years, seq) AS position
FROM trades
"""

EVENT_WINDOW = f"""
WITH {TRADES_CTE}
SELECT seq, market_id, trading_date, (trading_date - DATE '2013-05-08')::INT AS day_offset,
       {TRADE_COLUMNS_SQL}
FROM issues WHERE tenure = '3Y' AND abs(day_offset) <= 7
"""

TWO_PAYMENTS_REMAINING = f"""
WITH {TRADES_CTE}
SELECT seq, market_id, trading_date, tenure, tra_yie_close, tot_vol, remaining_months
FROM issues WHERE remaining_annual_payments = 2
"""

TENURE_SERIES = f"""
WITH {TRADES_CTE}, points AS (
    SELECT *, 'tra_yie_close' AS measure, tra_yie_close AS point FROM issues
    UNION ALL
    SELECT *, 'coupon', coupon FROM trades WHERE dataset = 'government_securities'
)
SELECT market_id, dataset, tenure, trading_date, measure, avg(point) AS value, count(*) AS n
FROM points WHERE tenure IS NOT NULL AND trading_date IS NOT NULL AND point IS NOT NULL
GROUP BY ALL
"""

QUARTERLY_VOLUME = f"""
WITH {_QUARTERS_CTE}
SELECT *, CASE WHEN volume > 0 THEN log10(volume) END AS log_volume,
       row_number() OVER (PARTITION BY market_id ORDER BY tenure_years, quarter, tenure) AS position
FROM quarters
"""

VOLUME_TREND = f"""
WITH {_QUARTERS_CTE}, points AS (
    SELECT *, log10(volume) AS y, quarter_no AS x FROM quarters WHERE volume > 0
)
SELECT market_id, tenure, count(*)::INT AS quarters, pow(10, 4 * regr_slope(y, x)) AS yearly_factor,
       pow(10, regr_intercept(y, x) + regr_slope(y, x) * max(x)) AS fitted_last,
       CASE WHEN min(y) < max(y) THEN round(regr_r2(y, x), 9) END AS r2
FROM points GROUP BY market_id, tenure HAVING count(*) >= 3
"""


def _unpivot_features_cte(*names: str) -> str:
    values = ", ".join(f"{name}::DOUBLE" for name in names)
    return f"""{TRADES_CTE},
features AS (
    SELECT seq, market_id, unnest({list(names)}) AS measure, unnest([{values}]) AS x FROM issues
)"""


FEATURE_CORRELATIONS = f"""
WITH {_unpivot_features_cte(*TRADE_MEASURES, "remaining_annual_payments", "remaining_months")}
SELECT a.market_id, a.measure AS col_a, b.measure AS col_b, count(a.x + b.x) AS n,
       CASE WHEN count(DISTINCT a.x) FILTER (b.x IS NOT NULL) > 1
             AND count(DISTINCT b.x) FILTER (a.x IS NOT NULL) > 1 THEN corr(a.x, b.x) END AS r
FROM features a JOIN features b USING (seq) GROUP BY 1, 2, 3
"""

FEATURE_SUMMARY = f"""
WITH {_unpivot_features_cte("tot_vol", "daily_change", "remaining_annual_payments", "remaining_months")}
SELECT market_id, measure, count(x) AS n, round(avg(x), 9) AS mean, round(stddev_samp(x), 9) AS std,
       round(min(x), 9) AS min, round(quantile_cont(x, 0.25), 9) AS q1,
       round(median(x), 9) AS median, round(quantile_cont(x, 0.75), 9) AS q3,
       round(max(x), 9) AS max
FROM features GROUP BY market_id, measure
"""

MATURITY_YIELD_GRID = f"""
WITH {TRADES_CTE}, cells AS (
    SELECT market_id, unnest(range(80)) AS cell FROM (SELECT DISTINCT market_id FROM issues)
), counts AS (
    SELECT market_id,
           10 * least(remaining_months // 25, 7) + least(floor(2 * tra_yie_low), 9)::INT AS cell,
           count(*) AS n
    FROM issues WHERE remaining_months BETWEEN 0 AND 200 AND tra_yie_low BETWEEN 0 AND 5
    GROUP BY ALL
)
SELECT market_id, (cell // 10 * 25)::INT AS months_from, cell % 10 / 2 AS yield_from,
       coalesce(n, 0) AS n
FROM cells LEFT JOIN counts USING (market_id, cell)
"""

_SPREAD_COLUMNS = ", ".join(
    f"round(i.{name} - s.{name}, 9) AS {name}" for name in TRADE_MEASURES
)

SPREADS = f"""
WITH {QUOTES_CTE}
SELECT market_id, tenure, trading_date,
       CASE WHEN s.seq IS NULL THEN 'issues' WHEN i.seq IS NULL THEN 'securities'
            ELSE 'both' END AS sides,
       {_SPREAD_COLUMNS}
FROM (FROM quotes WHERE dataset = 'investment_issues') i
FULL JOIN (FROM quotes WHERE dataset = 'government_securities') s
USING (market_id, tenure, trading_date)
"""

DAILY_CURVES = f"""
WITH {CURVES_CTE}
SELECT *, round(y10 - y3, 9) AS slope, slope < 0 AS inverted
FROM curves WHERE dataset IN ('investment_issues', 'government_securities')
"""

INVERSIONS = f"""
WITH {CURVES_CTE}, sloped AS (
    SELECT *, round(y10 - y3, 9) AS slope FROM curves WHERE y10 - y3 IS NOT NULL
), grouped AS (
    SELECT *, sum((slope >= 0)::INT) OVER (PARTITION BY market_id, dataset ORDER BY trading_date)
               AS normal_days
    FROM sloped
)
SELECT market_id, dataset, min(trading_date) AS start_date, max(trading_date) AS end_date,
       count(*)::INT AS days, min(slope) AS min_slope,
       first(trading_date ORDER BY slope, trading_date) AS trough_date
FROM grouped WHERE slope < 0 GROUP BY market_id, dataset, normal_days
"""

SHOCKS = f"""
WITH {_MOVES_CTE}
SELECT market_id, dataset, tenure, s.trading_date, round(change, 9) AS move,
       count(*) FILTER (q.trading_date < s.trading_date)::INT AS quotes_before,
       avg(q.tra_yie_close) FILTER (q.trading_date < s.trading_date) AS mean_before,
       count(*) FILTER (q.trading_date > s.trading_date)::INT AS quotes_after,
       avg(q.tra_yie_close) FILTER (q.trading_date > s.trading_date) AS mean_after
FROM moves s JOIN quotes q USING (market_id, dataset, tenure)
WHERE abs(round(change, 9)) >= 0.25 AND s.trading_date - previous_date <= 7
  AND abs(q.trading_date - s.trading_date) <= 7
GROUP BY 1, 2, 3, 4, 5
"""

VOLATILITY = f"""
WITH {_MOVES_CTE}
SELECT market_id, dataset, tenure, trading_date,
       CASE WHEN count(change) OVER (series ROWS 19 PRECEDING) = 20
            THEN round(stddev_samp(change) OVER (series ROWS 19 PRECEDING), 9) END AS volatility,
       min(tra_yie_close) OVER (series RANGE INTERVAL 364 DAYS PRECEDING) AS year_low,
       max(tra_yie_close) OVER (series RANGE INTERVAL 364 DAYS PRECEDING) AS year_high
FROM moves WINDOW {_SERIES_WINDOW}
"""

MONTHLY_BARS = f"""
WITH {QUOTES_CTE}
SELECT market_id, dataset, tenure, date_trunc('month', trading_date)::DATE AS month,
       count(*)::INT AS quotes, first(tra_yie_close ORDER BY trading_date) AS first_close,
       last(tra_yie_close ORDER BY trading_date) AS last_close,
       min(nullif(tra_yie_low, 0)) AS low, max(nullif(tra_yie_high, 0)) AS high,
       coalesce(sum(tot_vol) FILTER (tot_vol > 0), 0) AS volume,
       sum(tot_vol * tra_yie_close) FILTER (tot_vol > 0) / volume AS weighted_close
FROM quotes GROUP BY 1, 2, 3, 4
"""

VALUATIONS = f"""
WITH {QUOTES_CTE}, securities AS (FROM quotes WHERE dataset = 'government_securities'), timed AS (
    SELECT *,
           (12 * (maturity_year - year(trading_date)) + maturity_month - month(trading_date))::INT
               AS remaining_months
    FROM securities
), payments AS (
    SELECT seq, months / 12 AS years,
           (coupon + 100 * (months = remaining_months)::INT)
           / pow(1 + tra_yie_close / 100, months / 12) AS present_value
    FROM (
        SELECT *, unnest(generate_series(remaining_months, 0, -12)) AS months FROM timed
        WHERE coupon >= 0 AND tra_yie_close > -100
    )
)
SELECT market_id, tenure, trading_date, coupon, tra_yie_close, remaining_months,
       round(sum(present_value) - coupon * (1 - min(years)), 9) AS clean_price,
       round(sum(years * present_value) / sum(present_value) / (1 + tra_yie_close / 100), 9)
           AS modified_duration
FROM timed LEFT JOIN payments USING (seq) GROUP BY 1, 2, 3, 4, 5, 6
"""

HOLDING_RETURNS = f"""
WITH {TYPED_CTE}, quotes AS (
    SELECT *, tra_yie_close / 100 AS y,
           pow(1 + y, -tenure_years / CASE tenure[-1] WHEN 'M' THEN 12 ELSE 1 END) AS v
    FROM typed
    WHERE regexp_full_match(tenure, '[0-9]{{1,4}}[YM]') AND trading_date IS NOT NULL
      AND tra_yie_close <> 0 AND tra_yie_close > -100
    QUALIFY seq = max(seq) OVER (PARTITION BY market_id, dataset, tenure, trading_date)
), factors AS (
    SELECT market_id, dataset, tenure, trading_date,
           coalesce(lag(y) OVER series * (trading_date - lag(trading_date) OVER series) / 365
                    + lag(y) OVER series / y * (1 - v) + v, 1) AS factor
    FROM quotes WINDOW {_SERIES_WINDOW}
), grown AS (SELECT *, product(factor) OVER series AS growth FROM factors WINDOW {_SERIES_WINDOW})
SELECT *, growth / max(growth) OVER series AS peak_share FROM grown WINDOW {_SERIES_WINDOW}
"""

REBOUND = f"""
WITH {QUOTES_CTE}, bases AS (
    SELECT market_id, dataset, tenure, avg(tra_yie_close) AS base_close
    FROM quotes WHERE year(trading_date) = 2019 GROUP BY ALL
), means AS (
    SELECT market_id, dataset, tenure, date_trunc('quarter', trading_date)::DATE AS quarter,
           avg(tra_yie_close) AS mean_close
    FROM quotes GROUP BY ALL
)
SELECT *, round(mean_close - base_close, 9) AS gap,
       bool_and(gap > 0) OVER (PARTITION BY market_id, dataset, quarter) AS all_above
FROM means LEFT JOIN bases USING (market_id, dataset, tenure)
"""

LEAD_TIMES = f"""
WITH {INDICATORS_CTE}, firings AS (
    SELECT area_id, date FROM indicators WINDOW {AREA_WINDOW}
    QUALIFY indicator >= 0.5 AND NOT coalesce(lag(indicator) OVER area >= 0.5, false)
), pairs AS (
    SELECT DISTINCT market_id, dataset, start_date, area_id, end_date
    FROM ({INVERSIONS}) JOIN market_areas USING (market_id) WHERE area_id IS NOT NULL
)
SELECT pairs.*, date AS signal_date, (date - start_date)::INT AS lead_days
FROM pairs ASOF LEFT JOIN firings ON pairs.area_id = firings.area_id AND start_date <= date
"""
