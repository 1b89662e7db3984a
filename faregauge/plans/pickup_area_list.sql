-- Reference result of pickup_area_list in DuckDB SQL; follows the shared batch-layer definitions.
SELECT DISTINCT pickup_area AS area FROM serving
