"""DuckDB reference queries for the job outputs, over views named after the raw tables."""

from macrotide.functions.sql import day, parse_bounded_int, nan_to_null_sql
from macrotide.plans.bonds.sql import (
    RESUME_DATES_CTE,
    RESPONSE_RECORDS_CTE,
    TRADE_COLUMNS_SQL,
    TRADES_CTE,
)
from macrotide.plans.funds.sql import FUND_RECORDS_CTE
from macrotide.plans.prices.sql import NON_NULL_KEY_FILTER
from macrotide.sources.datasets import BOND_DATASETS, BOND_FIELDS

_BOND_FIELDS_SQL = ", ".join(BOND_FIELDS)

TABLE_STATUSES = f"""
WITH specs AS (
    SELECT *, file_name[:-13] AS table_name, [c.name FOR c IN column_specs] AS names,
           [c.field_type FOR c IN column_specs IF c.name = partition_field][1] AS field_type,
           len([
               c FOR c IN column_specs IF regexp_full_match(c.name, '[a-z0-9_]+')
               AND c.field_type IN ('STRING', 'INTEGER', 'FLOAT', 'DATE', 'TIMESTAMP')
           ]) AS good_columns
    FROM table_specs
    WHERE ends_with(file_name, '_schema.json') AND NOT contains(file_name, 'template')
), judged AS (
    SELECT *, unnest([1, 2]) AS run,
           regexp_full_match(table_name, '[a-z0-9_]+') AND good_columns > 0
           AND good_columns = len(names) AND list_unique(names) = len(names)
           AND CASE partition_type
               WHEN 'TIME' THEN field_type IN ('DATE', 'TIMESTAMP')
                            AND partition_range IN ('HOUR', 'DAY', 'MONTH', 'YEAR')
               WHEN 'INTEGER' THEN field_type = 'INTEGER' AND {parse_bounded_int("partition_range")} > 0
               ELSE true END AS valid
    FROM specs
)
SELECT run, table_name,
       CASE WHEN valid THEN ['successful', 'exists'][run] ELSE 'failed' END AS status,
       CASE WHEN valid THEN len(names)::INT END AS column_count,
       CASE WHEN valid AND partition_type IN ('TIME', 'INTEGER') THEN partition_field END
           AS partitioned_by
FROM judged
"""

FUND_DIVIDENDS = f"""
WITH {FUND_RECORDS_CTE}
SELECT regexp_replace(file_name, '[.]json$', '') AS fund, make_date(year, 1, 1) AS year,
       dividend, bonus
FROM fund_records
"""

ITEM_CATALOG = (
    "SELECT item_code, item, unit, item_group, item_category FROM item_lookup"
)

PREMISE_CATALOG = """
SELECT premise_code, premise, address, premise_type, state, district
FROM premise_lookup WHERE premise_code IS NOT NULL
"""

REFRESHED_HISTORY = f"""
WITH {RESUME_DATES_CTE}, {RESPONSE_RECORDS_CTE}
SELECT market_id, dataset, {_BOND_FIELDS_SQL} FROM bond_records
UNION
SELECT market_id, dataset, {_BOND_FIELDS_SQL} FROM sent_records JOIN resume USING (market_id)
WHERE request_date BETWEEN resume_date AND DATE '2025-06-20'
"""

HISTORY_WITH_EXTRA_FIELDS = f"""
WITH {RESUME_DATES_CTE}, {RESPONSE_RECORDS_CTE}, extras AS (
    SELECT response_id, dataset, record_no, list([field, value] ORDER BY field) AS pairs
    FROM fields WHERE field NOT IN {BOND_FIELDS} AND value IS NOT NULL GROUP BY ALL
), stored AS (
    SELECT market_id, dataset, {_BOND_FIELDS_SQL}, NULL::VARCHAR[][] AS pairs FROM bond_records
    UNION
    SELECT market_id, dataset, {_BOND_FIELDS_SQL}, pairs
    FROM sent_records JOIN resume USING (market_id)
    LEFT JOIN extras USING (response_id, dataset, record_no)
    WHERE request_date BETWEEN resume_date AND DATE '2025-06-20'
)
SELECT market_id, dataset, {_BOND_FIELDS_SQL}, pair[1] AS field, pair[2] AS value
FROM (SELECT *, unnest(coalesce(pairs, [NULL])) AS pair FROM stored)
"""

ISSUES_WITH_FEATURES = f"""
WITH {TRADES_CTE}
SELECT seq, market_id, trading_date, tenure, {TRADE_COLUMNS_SQL}, tenure_years,
       CASE WHEN maturity_year > tenure_years
            THEN make_date(maturity_year - tenure_years, maturity_month, 1) END AS issued_date,
       remaining_annual_payments, remaining_months
FROM issues
"""

EXPORTED_HISTORIES = f"""
SELECT market_id, dataset,
       row_number() OVER (PARTITION BY market_id, dataset ORDER BY seq) AS position, {_BOND_FIELDS_SQL},
       coalesce(len(data_sources), 0)::INT AS source_count
FROM bond_records LEFT JOIN bond_sources USING (dataset)
"""

ADVANCED_WATERMARKS = f"""
WITH latest AS (
    SELECT 'price_history' AS tablename, max(date)::DATE AS latest FROM price_feed
    UNION ALL SELECT 'labour_monthly', max(date) FROM labour_force
    UNION ALL
    SELECT dataset, max({day("trading_date")}) FROM bond_records
    WHERE dataset IN {BOND_DATASETS} GROUP BY dataset
)
SELECT tablename, coalesce(latest::VARCHAR, latest_date) AS latest_date
FROM load_marks FULL JOIN (FROM latest WHERE latest IS NOT NULL) USING (tablename)
"""

STALE_TABLES = f"""
SELECT today, tablename, max({day("latest_date")}) AS mark, coalesce(mark < today, true) AS stale
FROM (SELECT *, unnest([DATE '2025-06-19', DATE '2025-06-20']) AS today FROM load_marks)
WHERE tablename IS NOT NULL GROUP BY today, tablename
"""

RECOVERED_PRICES = f"""
WITH keyed AS (FROM price_feed WHERE {NON_NULL_KEY_FILTER}), last_days AS (
    SELECT source_file, max(date)::DATE AS last_day FROM keyed GROUP BY ALL
), file_marks AS (
    SELECT source_file,
           (SELECT max(last_day) FROM last_days e WHERE e.source_file < f.source_file) AS mark
    FROM last_days f
)
SELECT date, premise_code, item_code, {nan_to_null_sql("price")} AS price, source_file,
       (mark - date::DATE)::INT AS days_late
FROM keyed JOIN file_marks USING (source_file)
WINDOW same_key AS (PARTITION BY date, premise_code, item_code)
QUALIFY bool_and(coalesce(date <= mark, false)) OVER same_key AND seq = min(seq) OVER same_key
"""

TIME_PARTITIONS = f"""
SELECT table_name, left(day::VARCHAR, width) AS period, count(*) AS row_count,
       min(day) AS first_day, max(day) AS last_day
FROM (
    SELECT 'price_feed' AS table_name, 7 AS width, date::DATE AS day FROM price_feed
    UNION ALL SELECT 'bond_records', 4, {day("trading_date")} FROM bond_records
) GROUP BY 1, 2
"""

RANGE_PARTITIONS = """
SELECT item_code - (item_code % 100 + 100) % 100 AS range_start, count(*) AS row_count,
       count(DISTINCT item_code) AS item_count, min(item_code) AS min_code,
       max(item_code) AS max_code
FROM price_feed GROUP BY 1
"""
