"""DuckDB SQL equivalent of the soil temperature regression."""

from skygauge.operators.readings_sql import DISTINCT_READINGS_SQL, with_region_sql

SOIL_FIT_SQL = f"""
WITH points AS (
    SELECT region, avg(temperature_2m) AS x, avg(soil_temperature_28_to_100cm) AS y
    FROM {with_region_sql(DISTINCT_READINGS_SQL)}
    WHERE temperature_2m BETWEEN -90 AND 60 AND soil_temperature_28_to_100cm BETWEEN -90 AND 60
      AND isfinite(temperature_2m + soil_temperature_28_to_100cm)
    GROUP BY region, station_id, date::DATE
), lines AS (
    SELECT region, count(*) AS station_days, regr_slope(y, x) AS slope,
           regr_intercept(y, x) AS intercept
    FROM points GROUP BY region HAVING count(*) >= 3 AND count(DISTINCT x) >= 2)
SELECT region, station_days, slope, intercept, sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse
FROM lines JOIN points USING (region) GROUP BY ALL
"""
