-- Reference result of hourly_drilldown in DuckDB SQL; follows the shared batch-layer definitions.
SELECT year, month_num, service_date, day_of_week, hour, pickup_community_area, dropoff_community_area,
    duration_seconds, miles_tenths, fare_cents, tip_cents, additional_charges_cents, trip_total_cents,
    num_rides, ridetype
FROM hourly
WHERE service_date = DATE '2019-12-02' AND hour = '08AM' AND pickup_community_area = '8' AND dropoff_community_area = '31'
