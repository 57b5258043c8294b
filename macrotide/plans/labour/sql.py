"""DuckDB SQL equivalents of the labour analyses, over views named after the raw tables."""

from macrotide.plans.prices.sql import MONTHLY_MEANS_CTE, PLACES_CTE
from macrotide.sources.datasets import LABOUR_MEASURES

AREA_WINDOW = "area AS (PARTITION BY area_id ORDER BY date, seq)"

_FINITE_MEASURES = ", ".join(
    f"CASE WHEN isfinite({m}) THEN {m} END AS {m}" for m in LABOUR_MEASURES
)

FIGURES_CTE = f"""
figures AS (SELECT seq, area_id, date, {_FINITE_MEASURES} FROM labour_force WHERE date IS NOT NULL)"""


def _rolling_mean_sql(measure: str, window_size: int) -> str:
    frame = f"OVER (area ROWS {window_size - 1} PRECEDING)"
    return f"CASE WHEN count({measure}) {frame} = {window_size} THEN avg({measure}) {frame} END"


def indicator_sql(measure: str) -> str:
    """Return SQL for the 3-row mean minus the 12-row mean, over a window named ``area``."""
    return (
        f"round({_rolling_mean_sql(measure, 3)} - {_rolling_mean_sql(measure, 12)}, 9)"
    )


INDICATORS_CTE = f"""{FIGURES_CTE},
indicators AS (
    SELECT seq, area_id, date, {indicator_sql("u_rate")} AS indicator FROM figures WINDOW {AREA_WINDOW}
)"""

MONTHLY_RATES_CTE = """
rates AS (
    SELECT area_id, date_trunc('month', date)::DATE AS month, arg_max(u_rate, seq) AS u_rate
    FROM labour_force WHERE date IS NOT NULL AND isfinite(u_rate) GROUP BY 1, 2
)"""

SIGNAL = f"""
WITH {FIGURES_CTE}, indicators AS (
    SELECT seq, area_id, date, {", ".join(f"{indicator_sql(m)} AS {m}" for m in LABOUR_MEASURES)}
    FROM figures WINDOW {AREA_WINDOW}
)
SELECT *, min(CASE WHEN u_rate >= 0.5 THEN date END) OVER (PARTITION BY area_id) AS recession_start
FROM indicators
"""

MOVING_AVERAGES = f"""
WITH {FIGURES_CTE}, long AS (
    SELECT seq, area_id, date, unnest({list(LABOUR_MEASURES)}) AS measure,
           unnest([{", ".join(LABOUR_MEASURES)}]) AS x
    FROM figures
)
SELECT seq, measure, area_id, date, {_rolling_mean_sql("x", 3)} AS mean_3, {_rolling_mean_sql("x", 12)} AS mean_12
FROM long WINDOW area AS (PARTITION BY area_id, measure ORDER BY date, seq)
"""

CROSSINGS = f"""
WITH {INDICATORS_CTE}
SELECT area_id, threshold, date, indicator
FROM (SELECT *, unnest([0.5, 1.0])::DOUBLE AS threshold FROM indicators)
WHERE indicator >= threshold
QUALIFY row_number() OVER (PARTITION BY area_id, threshold ORDER BY date, seq) = 1
"""

EPISODES = f"""
WITH {INDICATORS_CTE}, grouped AS (
    SELECT *, sum(((indicator >= 0.5) IS NOT TRUE)::INT) OVER area AS quiet_rows,
           lead(seq) OVER area IS NULL AS is_last
    FROM indicators WINDOW {AREA_WINDOW}
)
SELECT area_id, row_number() OVER (PARTITION BY area_id ORDER BY quiet_rows)::INT AS episode_no,
       min(date) AS start_date, max(date) AS end_date, count(*)::INT AS row_count,
       max(indicator) AS peak, first(date ORDER BY indicator DESC, date) AS peak_date,
       bool_or(is_last) AS ongoing
FROM grouped WHERE indicator >= 0.5 GROUP BY area_id, quiet_rows
"""

STANDARD_SAHM_RULE = f"""
WITH {FIGURES_CTE}, averaged AS (
    SELECT seq, area_id, date, {_rolling_mean_sql("u_rate", 3)} AS mean_3 FROM figures WINDOW {AREA_WINDOW}
), lows AS (
    SELECT *, CASE WHEN count(mean_3) OVER past = 12 THEN min(mean_3) OVER past END AS prior_low
    FROM averaged
    WINDOW past AS (
        PARTITION BY area_id ORDER BY date, seq ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING
    )
)
SELECT *, round(mean_3 - prior_low, 9) AS gap, coalesce(gap >= 0.5, false) AS triggered FROM lows
"""

SEASONAL_ADJUSTMENT = f"""
WITH {MONTHLY_RATES_CTE}, trends AS (
    SELECT r.area_id, r.month, r.u_rate,
           CASE WHEN count(*) = 13 THEN sum(
               near.u_rate / CASE abs(datediff('month', r.month, near.month)) WHEN 6 THEN 24
                             ELSE 12 END
           ) END AS trend
    FROM rates r JOIN rates near
      ON near.area_id = r.area_id AND abs(datediff('month', r.month, near.month)) <= 6
    GROUP BY 1, 2, 3
), effects AS (
    SELECT area_id, month(month) AS month_of_year, avg(u_rate - trend) AS effect
    FROM trends GROUP BY 1, 2
), seasons AS (
    SELECT area_id, month_of_year,
           CASE WHEN count(effect) OVER area = 12
                THEN round(effect - avg(effect) OVER area, 9) END AS seasonal
    FROM effects WINDOW area AS (PARTITION BY area_id)
)
SELECT trends.*, seasonal, u_rate - seasonal AS adjusted
FROM trends JOIN seasons ON seasons.area_id = trends.area_id AND month_of_year = month(month)
"""

_HEADCOUNTS_CTE = """
headcounts AS (
    FROM (
        SELECT *, date_trunc('month', date)::DATE AS month FROM labour_force WHERE date IS NOT NULL
        QUALIFY seq = max(seq) OVER (PARTITION BY area_id, month)
    )
    WHERE isfinite(lf) AND lf > 0 AND isfinite(lf_unemployed)
)"""

NATIONAL_SIGNAL = f"""
WITH {_HEADCOUNTS_CTE}, country AS (
    SELECT month, count(*) AS areas, 100 * sum(lf_unemployed) / sum(lf) AS rate
    FROM headcounts GROUP BY month
), indicators AS (
    SELECT month, areas, round(rate, 9) AS u_rate, {indicator_sql("rate")} AS indicator
    FROM country WINDOW area AS (ORDER BY month)
)
SELECT *, (SELECT min(month) FROM indicators WHERE indicator >= 0.5) AS recession_start
FROM indicators
"""

STATE_OVERVIEW = f"""
WITH {MONTHLY_MEANS_CTE}, {PLACES_CTE}, {_HEADCOUNTS_CTE}, jobless AS (
    SELECT state, month, count(*) AS areas, 100 * sum(lf_unemployed) / sum(lf) AS rate
    FROM headcounts WHERE state IS NOT NULL GROUP BY ALL
), inflation AS (
    SELECT state, later.month, count(*) AS matched,
           100 * (exp(avg(ln(later.price / earlier.price))) - 1) AS pct
    FROM means later JOIN means earlier USING (premise_code, item_code)
    JOIN places USING (premise_code)
    WHERE earlier.month = later.month - INTERVAL 12 MONTH AND state IS NOT NULL GROUP BY ALL
)
SELECT state, month, coalesce(areas, 0) AS areas, round(rate, 9) AS u_rate,
       coalesce(matched, 0) AS matched, round(pct, 9) AS inflation_pct,
       round(rate + pct, 9) AS misery
FROM jobless FULL JOIN inflation USING (state, month)
"""
