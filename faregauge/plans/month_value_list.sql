-- Reference result of month_value_list in DuckDB SQL; follows the shared batch-layer definitions.
SELECT DISTINCT month || ' ' || year AS label, year, month FROM serving
