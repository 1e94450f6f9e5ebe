-- Row-count check of the nine warehouse tables.
SELECT table_name, row_count, row_count > 0 AS passed FROM build_warehouse
