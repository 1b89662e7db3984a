-- Reference result of batch_layer_rebuild in DuckDB SQL; follows the shared batch-layer definitions.
SELECT * FROM serving
