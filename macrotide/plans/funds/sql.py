"""DuckDB SQL equivalents of the fund analyses, over views named after the raw tables."""

from macrotide.plans.bonds.sql import TYPED_CTE

_ENVELOPES_CTE = """
envelopes AS (
    SELECT file_name, CASE WHEN json_valid(body) THEN body END::JSON AS envelope FROM fund_files
)"""


def _json_number(field: str) -> str:
    is_number = f"json_type(record, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN try_cast(record ->> '$.{field}' AS DOUBLE) END"


FUND_RECORDS_CTE = f"""{_ENVELOPES_CTE},
elements AS (
    SELECT file_name, unnest(list) AS record, generate_subscripts(list, 1) AS record_no
    FROM (SELECT file_name, json_extract(envelope, '$.data[*]') AS list FROM envelopes)
), fund_records AS (
    SELECT file_name, record_no,
           CASE WHEN json_type(record, '$.year') = 'UBIGINT'
                 AND {_json_number("year")} BETWEEN 1 AND 9999
                THEN try_cast(record ->> '$.year' AS INT) END AS year,
           {_json_number("dividend")} AS dividend, {_json_number("bonus")} AS bonus
    FROM elements
)"""

RATES_CTE = f"""{FUND_RECORDS_CTE},
rates AS (
    SELECT file_name, year, arg_max(dividend + coalesce(bonus, 0), record_no) AS rate
    FROM fund_records WHERE year IS NOT NULL AND dividend IS NOT NULL GROUP BY ALL
)"""

PROVENANCE = f"""
WITH {_ENVELOPES_CTE}, listed AS (
    SELECT file_name, json_extract(envelope, '$.meta.data_sources[*]') AS list,
           coalesce(json_array_length(envelope, '$.data'), 0)::INT AS record_count
    FROM envelopes
)
SELECT file_name, source_no::INT AS source_no, source ->> 'name' AS name, source ->> 'url' AS url,
       source ->> 'date_collected' AS date_collected, source ->> 'notes' AS notes, record_count
FROM (SELECT *, unnest(list) AS source, generate_subscripts(list, 1) AS source_no FROM listed)
"""

COMPOUND_GROWTH = f"""
WITH {RATES_CTE}, grown AS (
    SELECT *, row_number() OVER fund::INT AS years, product(1 + rate / 100) OVER fund AS growth
    FROM (SELECT file_name, year, round(rate, 9) AS rate FROM rates)
    WINDOW fund AS (PARTITION BY file_name ORDER BY year)
)
SELECT *,
       CASE WHEN growth > 0 THEN round(100 * (pow(growth, 1 / years) - 1), 9) END AS annualised_pct,
       rank() OVER (PARTITION BY year ORDER BY rate DESC) AS year_rank
FROM grown
"""

REAL_RETURNS = f"""
WITH {RATES_CTE}, {TYPED_CTE}, item_years AS (
    SELECT item_code, year(date) AS year, avg(price) AS price
    FROM price_feed WHERE isfinite(price) AND price > 0 GROUP BY ALL
), inflation AS (
    SELECT later.year, exp(avg(ln(later.price / earlier.price))) AS factor
    FROM item_years later JOIN item_years earlier USING (item_code)
    WHERE earlier.year = later.year - 1 GROUP BY ALL
), yields AS (
    SELECT year(trading_date) AS year, avg(tra_yie_close) AS ten_year FROM typed
    WHERE dataset = 'government_securities' AND tenure = '10Y' AND tra_yie_close <> 0 GROUP BY ALL
)
SELECT file_name, year, round(rates.rate, 9) AS rate, round(100 * (factor - 1), 9) AS inflation_pct,
       round(ten_year, 9) AS bond_yield, round((100 + rates.rate) / factor - 100, 9) AS real_pct,
       round(rates.rate - ten_year, 9) AS excess_pct
FROM rates LEFT JOIN inflation USING (year) LEFT JOIN yields USING (year)
"""
