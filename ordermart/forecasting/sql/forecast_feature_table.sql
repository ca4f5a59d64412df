SELECT
    product_id, week_start, category, units,
    lag(units, 1) OVER w AS lag_1,
    lag(units, 4) OVER w AS lag_4,
    lag(units, 52) OVER w AS lag_52,
    avg(units) OVER (w ROWS 3 PRECEDING) AS mean_4,
    week_no - max(week_no) FILTER (units > 0) OVER w AS weeks_since_sale,
    last_value(mean_price IGNORE NULLS) OVER w AS last_price,
    (
        SELECT count(DISTINCT holiday_date)
        FROM holiday_calendar
        WHERE holiday_state IS NULL AND holiday_date BETWEEN week_start + 7 AND week_start + 13
    ) AS holidays_next_week,
    lead(units) OVER w AS next_units
FROM product_series
WINDOW w AS (PARTITION BY product_id ORDER BY week_start)
