-- One row per day from the first party's creation day (tenant zone) to five
-- years after the run day.
WITH b AS (
  SELECT CAST(min(timezone({{tenant_zone}}, created_at)) AS DATE) AS first_day,
         CAST(timezone({{tenant_zone}}, {{as_of}}) AS DATE) AS run_day
  FROM leasing_party),
d AS (SELECT CAST(unnest(generate_series(first_day, run_day + INTERVAL 1826 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key, day AS date,
  year(day) AS year, quarter(day) AS quarter, month(day) AS month, monthname(day) AS month_name,
  dayofmonth(day) AS day_of_month, dayofyear(day) AS day_of_year,
  dayofweek(day) AS day_of_week, isodow(day) AS iso_day_of_week, dayname(day) AS day_name,
  weekofyear(day) AS iso_week,
  CAST(date_trunc('month', day) AS DATE) AS month_start, last_day(day) AS month_end,
  CAST(day - (isodow(day) - 1) * INTERVAL 1 DAY AS DATE) AS week_start,
  CAST(day + (7 - isodow(day)) * INTERVAL 1 DAY AS DATE) AS week_end,
  isodow(day) >= 6 AS is_weekend, CAST(NULL AS VARCHAR) AS holiday_name, false AS is_holiday
FROM d
