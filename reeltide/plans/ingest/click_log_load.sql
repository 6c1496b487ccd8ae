SELECT *, click_time::DATE AS click_day
FROM (SELECT * REPLACE (click_time - INTERVAL 8 HOUR AS click_time) FROM $logged_clicks)
