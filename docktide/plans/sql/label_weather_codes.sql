-- The given lookup has other wording, so the built-in labels are listed here.
WITH wording (codes, weather_description) AS (VALUES
    ([0], 'Ciel dégagé'), ([1], 'Principalement dégagé'), ([2], 'Partiellement nuageux'),
    ([3], 'Couvert'), ([45, 48], 'Brouillard'), ([51], 'Bruine faible'), ([53], 'Bruine modérée'),
    ([55], 'Bruine forte'), ([56, 57], 'Bruine verglaçante'), ([61], 'Pluie faible'),
    ([63], 'Pluie modérée'), ([65], 'Pluie forte'), ([66, 67], 'Pluie verglaçante'),
    ([71], 'Neige faible'), ([73], 'Neige modérée'), ([75], 'Neige forte'),
    ([77], 'Grains de neige'), ([80], 'Averses faibles'), ([81], 'Averses modérées'),
    ([82], 'Averses fortes'), ([85, 86], 'Averses de neige'), ([95], 'Orage'),
    ([96, 99], 'Orage avec grêle')
), counts AS (
    SELECT weather_code, count(*) AS forecast_count
    FROM (SELECT unnest(hourly.weather_code) AS weather_code FROM weather_snapshots)
    WHERE weather_code IS NOT NULL
    GROUP BY ALL
)
SELECT weather_code, weather_description, forecast_count
FROM counts LEFT JOIN wording ON list_contains(codes, weather_code)
