"""DuckDB SQL implementations of the price analyses, over views named after the raw tables."""

from macrotide.functions.sql import day, nan_to_null_sql

NON_NULL_KEY_FILTER = (
    "date IS NOT NULL AND premise_code IS NOT NULL AND item_code IS NOT NULL"
)
VALID_PRICE_FILTER = "isfinite(price) AND price > 0"

OBSERVATIONS_CTE = f"""
observations AS (
    SELECT *, date_trunc('month', date)::DATE AS month
    FROM (
        SELECT * FROM price_feed WHERE {NON_NULL_KEY_FILTER}
        QUALIFY row_number() OVER (PARTITION BY date, premise_code, item_code ORDER BY seq) = 1
    )
    WHERE {VALID_PRICE_FILTER}
)"""

MONTHLY_MEANS_CTE = f"""{OBSERVATIONS_CTE},
means AS (
    SELECT premise_code, item_code, month, avg(price) AS price FROM observations GROUP BY ALL
)"""

MONTHLY_MEDIANS_CTE = f"""{OBSERVATIONS_CTE},
medians AS (
    SELECT item_code, month, count(*) AS observations, median(price) AS median_price
    FROM observations GROUP BY ALL
)"""

PLACES_CTE = """
places AS (
    SELECT premise_code, min(premise_type) AS premise_type, min(state) AS state,
           min(district) AS district
    FROM premise_lookup GROUP BY ALL
)"""

PRODUCTS_CTE = """
products AS (
    SELECT item_code, min(item) AS item, min(unit) AS unit, min(item_group) AS item_group,
           min(item_category) AS item_category
    FROM item_lookup GROUP BY ALL
)"""

PRICE_WATERMARK_SQL = f"(SELECT max({day('latest_date')}) FROM load_marks WHERE tablename = 'price_history')"

FILE_MONTH_SQL = day(
    "(regexp_extract(source_file, '^prices_(.{7})[.]parquet$', 1) || '-01')"
)

DEDUPLICATED_PRICES = f"""
SELECT seq, date, premise_code, item_code, {nan_to_null_sql("price")} AS price,
       count(*) OVER same_key AS copies
FROM price_feed
WINDOW same_key AS (PARTITION BY date, premise_code, item_code)
QUALIFY seq = min(seq) OVER same_key
"""

ENRICHED_PRICES = f"""
WITH {PLACES_CTE}, {PRODUCTS_CTE}
SELECT seq, date, f.premise_code, f.item_code, {nan_to_null_sql("price")} AS price,
       item, unit, item_group, item_category, premise_type, state, district,
       products.item_code IS NOT NULL AS item_known,
       places.premise_code IS NOT NULL AS premise_known
FROM price_feed f
LEFT JOIN products ON products.item_code = f.item_code
LEFT JOIN places ON places.premise_code = f.premise_code
"""

FEED_QUALITY = f"""
WITH last_days AS (
    SELECT source_file, max(date)::DATE AS last_day FROM price_feed GROUP BY ALL
), file_marks AS (
    SELECT source_file,
           (SELECT max(last_day) FROM last_days e WHERE e.source_file < f.source_file) AS mark
    FROM last_days f
), judged AS (
    SELECT *, {NON_NULL_KEY_FILTER} AND row_number() OVER same_key > 1 AS is_repeat,
           first_value({nan_to_null_sql("price")}) OVER same_key AS first_price
    FROM price_feed JOIN file_marks USING (source_file)
    WINDOW same_key AS (PARTITION BY date, premise_code, item_code ORDER BY seq)
)
SELECT source_file, count(*) AS row_count,
       count(*) FILTER (NOT ({NON_NULL_KEY_FILTER})) AS null_keys,
       count(*) FILTER (({VALID_PRICE_FILTER}) IS NOT TRUE) AS bad_prices,
       count(*) FILTER (is_repeat) AS repeats,
       count(*) FILTER (is_repeat AND {nan_to_null_sql("price")} IS DISTINCT FROM first_price)
           AS conflicts,
       count(*) FILTER (date::DATE <= mark) AS late_rows,
       count(item_code) FILTER (
           NOT EXISTS (FROM item_lookup l WHERE l.item_code = judged.item_code)
       ) AS unknown_items,
       count(premise_code) FILTER (
           NOT EXISTS (FROM premise_lookup l WHERE l.premise_code = judged.premise_code)
       ) AS unknown_premises
FROM judged GROUP BY source_file
"""

MONTHS_DUE = f"""
WITH filed AS (
    SELECT {FILE_MONTH_SQL} AS file_month, date_trunc('second', date) AS date FROM price_feed
), due AS (
    SELECT unnest(generate_series(
        date_trunc('month', coalesce({PRICE_WATERMARK_SQL}, (SELECT min(file_month) FROM filed))),
        DATE '2025-06-01', INTERVAL 1 MONTH
    ))::DATE AS due_month
)
SELECT strftime(due_month, '%Y-%m') AS month, count(file_month) AS row_count,
       count(date) FILTER (coalesce(date > {PRICE_WATERMARK_SQL}, true)) AS new_rows,
       count(file_month) = 0 AS missing
FROM due LEFT JOIN filed ON file_month = due_month GROUP BY due_month
"""

ARCHIVE_MISMATCHES = f"""
WITH both_sides AS (
    SELECT 'archive' AS side, seq, {day("date")} AS day, premise_code, item_code, price
    FROM price_archive WHERE starts_with(source_file, 'prices_annual')
    UNION ALL
    SELECT 'feed', seq, date::DATE, premise_code, item_code, price FROM price_feed
), firsts AS (
    SELECT side, day, premise_code, item_code, {nan_to_null_sql("price")} AS price
    FROM both_sides WHERE day IS NOT NULL AND premise_code IS NOT NULL AND item_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY side, day, premise_code, item_code ORDER BY seq) = 1
)
SELECT day, premise_code, item_code,
       CASE WHEN f.side IS NULL THEN 'archive_only' WHEN a.side IS NULL THEN 'feed_only'
            ELSE 'price_differs' END AS finding,
       a.price AS archive_price, f.price AS feed_price
FROM (FROM firsts WHERE side = 'archive') a
FULL JOIN (FROM firsts WHERE side = 'feed') f USING (day, premise_code, item_code)
WHERE (a.side IS NULL OR f.side IS NULL OR a.price IS DISTINCT FROM f.price)
  AND date_trunc('month', day) IN (
      SELECT date_trunc('month', day) FROM firsts GROUP BY 1 HAVING count(DISTINCT side) = 2
  )
"""

SPELLS = f"""
WITH {OBSERVATIONS_CTE}, changes AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER series AS changed FROM observations
    WINDOW series AS (PARTITION BY premise_code, item_code ORDER BY date)
), numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY premise_code, item_code ORDER BY date) AS spell
    FROM changes
)
SELECT premise_code, item_code, min(date) AS valid_from,
       lead(min(date)) OVER (PARTITION BY premise_code, item_code ORDER BY spell) AS valid_to,
       max(date) AS last_seen, price, count(*) AS observations
FROM numbered GROUP BY premise_code, item_code, spell, price
"""

MONTH_END_PANEL = f"""
WITH {OBSERVATIONS_CTE}, reached AS (
    SELECT *, last_day(month + to_months(unnest([0, 1, 2, 3, 4]))) AS month_end FROM observations
)
SELECT premise_code, item_code, month_end, price, (month_end - date::DATE)::INT AS age_days
FROM reached WHERE month_end <= DATE '2025-06-20' AND month_end - date::DATE <= 90
QUALIFY row_number() OVER (PARTITION BY premise_code, item_code, month_end ORDER BY date DESC) = 1
"""

CHANGE_FREQUENCY = f"""
WITH {OBSERVATIONS_CTE}, revisits AS (
    SELECT *, 100 * (price / lag(price) OVER series - 1) AS pct FROM observations
    WINDOW series AS (PARTITION BY premise_code, item_code ORDER BY date)
)
SELECT item_code, month, count(*) AS revisits, count(*) FILTER (pct > 0) AS rises,
       count(*) FILTER (pct < 0) AS cuts, round(avg(pct) FILTER (pct > 0), 9) AS mean_rise_pct,
       round(avg(pct) FILTER (pct < 0), 9) AS mean_cut_pct
FROM revisits WHERE pct IS NOT NULL GROUP BY ALL
"""

HISTOGRAM = """
WITH prices AS (
    SELECT item_code, price FROM price_feed WHERE item_code IS NOT NULL AND isfinite(price)
), ranges AS (
    SELECT item_code,
           min(price) - CASE WHEN min(price) = max(price) THEN 0.5 ELSE 0 END AS lo,
           max(price) + CASE WHEN min(price) = max(price) THEN 0.5 ELSE 0 END AS hi
    FROM prices GROUP BY item_code
), counts AS (
    SELECT item_code, least(floor(round(10 * (price - lo) / (hi - lo), 9)), 9)::INT AS bin,
           count(*) AS n
    FROM prices JOIN ranges USING (item_code) GROUP BY ALL
)
SELECT item_code, bin, round(lo + bin * (hi - lo) / 10, 9) AS bin_from,
       round(lo + (bin + 1) * (hi - lo) / 10, 9) AS bin_to, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(10))::INT AS bin FROM ranges) LEFT JOIN counts USING (item_code, bin)
"""

ITEM_SUMMARY = f"""
WITH {OBSERVATIONS_CTE}
SELECT item_code, count(*) AS n, avg(price) AS mean, round(stddev_samp(price), 9) AS std,
       min(price) AS min, quantile_cont(price, 0.25) AS q1, median(price) AS median,
       quantile_cont(price, 0.75) AS q3, max(price) AS max
FROM observations GROUP BY item_code
"""

OUTLIERS = f"""
WITH {OBSERVATIONS_CTE}, quartiles AS (
    SELECT item_code, month, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
    FROM observations GROUP BY ALL HAVING count(*) >= 8
)
SELECT seq, date, premise_code, item_code, price,
       round(q1 - 3 * (q3 - q1), 9) AS low_fence, round(q3 + 3 * (q3 - q1), 9) AS high_fence
FROM observations JOIN quartiles USING (item_code, month)
WHERE price < low_fence OR price > high_fence
"""

LOCATION_ROLLUP = f"""
WITH {OBSERVATIONS_CTE}, {PLACES_CTE}
SELECT CASE grouping(state, district) WHEN 0 THEN 'district' WHEN 1 THEN 'state'
            ELSE 'country' END AS level,
       item_code, month, state, district, count(*) AS observations,
       count(DISTINCT premise_code) AS premises, avg(price) AS mean_price,
       median(price) AS median_price, min(price) AS min_price, max(price) AS max_price
FROM observations LEFT JOIN places USING (premise_code)
GROUP BY item_code, month, ROLLUP (state, district)
"""

CHEAPEST_PREMISES = f"""
WITH {MONTHLY_MEANS_CTE}, {PLACES_CTE}
SELECT month, state, item_code,
       row_number() OVER (
           PARTITION BY month, state, item_code ORDER BY round(price, 9), premise_code
       )::INT AS place,
       premise_code, round(price, 9) AS mean_price
FROM means JOIN places USING (premise_code) WHERE state IS NOT NULL QUALIFY place <= 3
"""

ITEM_INFLATION = f"""
WITH {MONTHLY_MEDIANS_CTE}
SELECT m.item_code, m.month, m.observations, m.median_price,
       round(100 * (m.median_price / p.median_price - 1), 9) AS mom_pct,
       round(100 * (m.median_price / y.median_price - 1), 9) AS yoy_pct
FROM medians m
LEFT JOIN medians p ON p.item_code = m.item_code AND p.month = m.month - INTERVAL 1 MONTH
LEFT JOIN medians y ON y.item_code = m.item_code AND y.month = m.month - INTERVAL 12 MONTH
"""

MOMENTUM = f"""
WITH {MONTHLY_MEDIANS_CTE}, signals AS (
    SELECT item_code, month, median_price,
           CASE WHEN row_number() OVER item >= 12 THEN round(100 * (
               avg(median_price) OVER (item ROWS 2 PRECEDING)
               / avg(median_price) OVER (item ROWS 11 PRECEDING) - 1
           ), 9) END AS signal_pct
    FROM medians WINDOW item AS (PARTITION BY item_code ORDER BY month)
)
SELECT *, coalesce(signal_pct >= 5, false) AS surge,
       min(CASE WHEN signal_pct >= 5 THEN month END) OVER (PARTITION BY item_code) AS first_surge
FROM signals
"""

CHAINED_INDEX = f"""
WITH {MONTHLY_MEANS_CTE}, {PRODUCTS_CTE}, priced AS (
    SELECT item_category, means.* FROM means JOIN products USING (item_code)
    WHERE item_category IS NOT NULL
), calendar AS (
    SELECT item_category, month,
           lag(month) OVER (PARTITION BY item_category ORDER BY month) AS previous_month
    FROM priced GROUP BY item_category, month
), links AS (
    SELECT item_category, later.month, count(earlier.price) AS matched,
           coalesce(exp(avg(ln(later.price / earlier.price))), 1) AS link
    FROM priced later JOIN calendar USING (item_category, month)
    LEFT JOIN means earlier ON earlier.month = previous_month
     AND earlier.premise_code = later.premise_code AND earlier.item_code = later.item_code
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY item_category ORDER BY month) AS price_index
FROM links
"""

CHANGE_CORRELATIONS = f"""
WITH {MONTHLY_MEDIANS_CTE}, changes AS (
    SELECT m.item_code, m.month, round(ln(m.median_price / p.median_price), 12) AS change
    FROM medians m
    JOIN medians p ON p.item_code = m.item_code AND p.month = m.month - INTERVAL 1 MONTH
)
SELECT a.item_code AS item_a, b.item_code AS item_b, count(*)::INT AS months,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
            THEN round(corr(a.change, b.change), 9) END AS r
FROM changes a JOIN changes b ON a.month = b.month AND a.item_code < b.item_code
GROUP BY 1, 2 HAVING count(*) >= 12
"""


def _normalize_text_sql(text: str) -> str:
    lowered = (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    return rf"nullif(trim(regexp_replace({lowered}, '[ \t\r\n]+', ' ', 'g'), ' '), '') AS {text}"


DUPLICATE_PREMISES = f"""
WITH RECURSIVE shops AS (
    SELECT premise_code, {", ".join(map(_normalize_text_sql, ["address", "premise", "state", "district"]))}
    FROM premise_lookup WHERE premise_code IS NOT NULL
), links AS (
    SELECT a.premise_code AS one, b.premise_code AS other FROM shops a JOIN shops b USING (address)
    UNION
    SELECT a.premise_code, b.premise_code FROM shops a JOIN shops b USING (premise, state, district)
), reach AS (
    SELECT DISTINCT premise_code, premise_code AS reached FROM shops
    UNION
    SELECT premise_code, other FROM reach JOIN links ON reached = one
)
SELECT premise_code, min(reached) AS group_code, count(*) AS group_size FROM reach GROUP BY ALL
"""

MERGED_HISTORIES = f"""
SELECT group_code, item_code, date_trunc('month', date)::DATE AS month, count(*) AS observations,
       avg(price) AS mean_price
FROM (
    FROM price_feed JOIN ({DUPLICATE_PREMISES}) USING (premise_code)
    WHERE group_size > 1 AND {NON_NULL_KEY_FILTER}
    QUALIFY seq = min(seq) OVER (PARTITION BY date, group_code, item_code)
)
WHERE {VALID_PRICE_FILTER} GROUP BY ALL
"""
