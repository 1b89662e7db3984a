-- Reference result of area_lookup_load in DuckDB SQL; follows the shared batch-layer definitions.
SELECT area_name, area_num FROM community_areas
