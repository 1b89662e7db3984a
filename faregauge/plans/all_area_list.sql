-- Reference result of all_area_list in DuckDB SQL; follows the shared batch-layer definitions.
SELECT pickup_area AS area FROM serving UNION SELECT dropoff_area FROM serving
