SELECT
    date, day(date)::INT AS day, month(date)::INT AS monthnumber, monthname(date) AS monthname,
    quarter(date)::INT AS quarter, dayname(date) AS weekday, year(date)::INT AS year,
    holiday_date IS NOT NULL AS is_holiday, holiday_name, isodow(date) >= 6 AS is_weekend,
    CASE
        WHEN month(date) IN (12, 1, 2) THEN 'Verão'
        WHEN month(date) IN (3, 4, 5) THEN 'Outono'
        WHEN month(date) IN (6, 7, 8) THEN 'Inverno'
        ELSE 'Primavera'
    END AS season,
    day(date) NOT BETWEEN 6 AND 27 AS payday_window
FROM (SELECT DATE '2016-01-01' + n::INT AS date FROM range(1096) days(n))
LEFT JOIN public_holidays ON holiday_date = date
