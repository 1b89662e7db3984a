-- Reference result of daily_rides_vs_transit in DuckDB SQL; follows the shared batch-layer definitions.
SELECT coalesce(t.service_date, r.service_date) AS service_date,
    CAST(coalesce(t.rs, 0) AS BIGINT) AS rideshare_rides, CAST(coalesce(t.tx, 0) AS BIGINT) AS taxi_rides,
    r.bus_count, r.rail_count
FROM (SELECT service_date, count(*) FILTER (WHERE ridetype = 'rideshare') AS rs, count(*) FILTER (WHERE ridetype = 'taxi') AS tx
      FROM trips_timed WHERE service_date IS NOT NULL GROUP BY service_date) t
FULL OUTER JOIN (
    SELECT service_date,
        CASE WHEN count(*) = 1 THEN CAST(any_value(bus_count) AS BIGINT) END AS bus_count,
        CASE WHEN count(*) = 1 THEN CAST(any_value(rail_count) AS BIGINT) END AS rail_count
    FROM (SELECT DISTINCT CAST(try_strptime(service_date, '%m/%d/%Y') AS DATE) AS service_date,
                 day_type, bus_count, rail_count, total_count
          FROM transit_ridership
          WHERE service_date IS NOT NULL AND service_date <> '' AND bus_count IS NOT NULL AND rail_count IS NOT NULL
            AND regexp_full_match(service_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}'))
    WHERE service_date IS NOT NULL
    GROUP BY service_date) r
  ON t.service_date = r.service_date
