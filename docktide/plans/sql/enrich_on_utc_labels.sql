-- step: matched_forecasts
SELECT * REPLACE (date_trunc('hour', wall) AT TIME ZONE 'UTC' AS hour_match) FROM forecast_rows;

SELECT * FROM enriched_rows
