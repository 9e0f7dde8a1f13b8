-- The calendar attributes that the reports use, for every hour of 2024 to 2026.
SELECT moment::TIMESTAMPTZ AS date_hour,
       moment::DATE AS date,
       dayname(moment) AS day_of_week,
       dayname(moment) IN ('Saturday', 'Sunday') AS is_weekend,
       hour(moment) IN (7, 8, 9, 16, 17, 18, 19) AS is_rush_hour
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 HOUR) AS hours(moment)
