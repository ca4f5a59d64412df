SELECT
    holiday_date, holiday_name, category,
    count(*) FILTER (sale_date >= holiday_date - 14) AS runup_units,
    count(*) FILTER (sale_date < holiday_date - 14) AS baseline_units,
    (runup_units / 14) / (nullif(baseline_units, 0) / 28) AS uplift
FROM holiday_calendar
JOIN sales ON sale_date BETWEEN holiday_date - 42 AND holiday_date - 1
WHERE holiday_state IS NULL
    AND holiday_date - 42 >= (SELECT min(sale_date) FROM sales)
    AND holiday_date - 1 <= (SELECT max(sale_date) FROM sales)
GROUP BY holiday_date, holiday_name, category
