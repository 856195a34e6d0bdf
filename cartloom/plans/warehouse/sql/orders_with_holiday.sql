SELECT DISTINCT order_id, orderdate, is_holiday, holiday_name, season, is_weekend, payday_window
FROM $facts JOIN $date_dimension_load ON date = orderdate
