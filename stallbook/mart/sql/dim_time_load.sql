WITH days AS (
    SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS d
    UNION
    SELECT unnest(generate_series(
        make_date(year(min(sale_date)), 1, 1), make_date(year(max(sale_date)), 12, 31),
        INTERVAL 1 DAY
    ))::DATE
    FROM sales_transactions
)
SELECT row_number() OVER (ORDER BY year(d) <> 2026, d) AS time_key, d AS full_date,
       year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month,
       rpad(monthname(d), 9, ' ') AS month_name, day(d)::INT AS day,
       dayofweek(d)::INT AS day_of_week, rpad(dayname(d), 9, ' ') AS day_name,
       isodow(d) > 5 AS is_weekend
FROM days
