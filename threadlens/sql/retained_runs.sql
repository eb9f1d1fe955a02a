-- Raw post rows of runs newer than 60 days before the newest loaded run's day.
SELECT *
FROM raw_submissions
WHERE run_id > strftime(CAST(strptime((SELECT max(run_id) FROM raw_submissions), '%Y%m%d') AS DATE) - INTERVAL 60 DAY, '%Y%m%d')
