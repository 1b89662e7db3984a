-- Reference result of transit_ingest in DuckDB SQL; follows the shared batch-layer definitions.
SELECT service_date, day_type, CAST(bus_count AS BIGINT) AS bus_count, CAST(rail_count AS BIGINT) AS rail_count,
    CAST(total_count AS BIGINT) AS total_count
FROM transit_ridership
WHERE service_date IS NOT NULL AND service_date <> '' AND bus_count IS NOT NULL AND rail_count IS NOT NULL
