-- The normal equations of the two centred regressors, solved by Cramer's rule.
WITH cases AS (
    SELECT network_id, abs(change) AS y, temperature AS t, (weather_code BETWEEN 51 AND 99)::INT AS w
    FROM station_changes JOIN hour_weather USING (network_id, hour_match)
    WHERE temperature IS NOT NULL AND weather_code IS NOT NULL
), moments AS (
    SELECT network_id, count(*) AS case_count, avg(y) AS mean_y, avg(t) AS mean_t, avg(w) AS mean_w,
           var_pop(t) AS tt, var_pop(w) AS ww, covar_pop(t, w) AS tw,
           covar_pop(t, y) AS ty, covar_pop(w, y) AS wy,
           count(DISTINCT w) = 2 AND count(DISTINCT (t, w)) > 2 AS is_unique
    FROM cases
    GROUP BY network_id
), slopes AS (
    SELECT *, CASE WHEN is_unique THEN (ty * ww - wy * tw) / (tt * ww - tw * tw) END AS per_degree,
           CASE WHEN is_unique THEN (wy * tt - ty * tw) / (tt * ww - tw * tw) END AS wet_effect
    FROM moments
)
SELECT network_id, case_count, mean_y - per_degree * mean_t - wet_effect * mean_w AS intercept,
       per_degree, wet_effect
FROM slopes
