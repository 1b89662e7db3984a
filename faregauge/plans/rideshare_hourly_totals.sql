-- Reference result of rideshare_hourly_totals in DuckDB SQL; follows the shared batch-layer definitions.
SELECT year, month_num, service_date, day_of_week, hour, pickup_community_area, dropoff_community_area,
    duration_seconds, miles_tenths, fare_cents, tip_cents, additional_charges_cents, trip_total_cents,
    rideshare_pool_authorized, num_rides, ridetype
FROM hourly WHERE ridetype = 'rideshare'
