-- Reference result of daily_rides_vs_covid in DuckDB SQL; follows the shared batch-layer definitions.
SELECT c.service_date, c.cases_total,
    CAST(coalesce(t.rs, 0) AS BIGINT) AS rideshare_rides, CAST(coalesce(t.tx, 0) AS BIGINT) AS taxi_rides
FROM (SELECT CAST(try_strptime(service_date, '%m/%d/%Y') AS DATE) AS service_date, cases_total
      FROM covid_daily WHERE service_date IS NOT NULL AND service_date <> '' AND cases_total IS NOT NULL) c
LEFT JOIN (SELECT service_date, count(*) FILTER (WHERE ridetype = 'rideshare') AS rs, count(*) FILTER (WHERE ridetype = 'taxi') AS tx
           FROM trips_timed WHERE service_date IS NOT NULL GROUP BY service_date) t
  ON t.service_date = c.service_date
