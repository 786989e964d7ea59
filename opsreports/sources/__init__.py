"""Input tables (schemas, checked loads, copy keys) and report table sinks."""

from opsreports.sources.tables import (COPY_KEYS, SCHEMAS, SchemaMismatch, Tables, check_schema, fold_case,
                                       distinct_rows, read_table, register_views, table_path)

__all__ = ["COPY_KEYS", "SCHEMAS", "SchemaMismatch", "Tables", "check_schema", "distinct_rows", "fold_case",
           "read_table", "register_views", "table_path"]

from opsreports.sources.sinks import (append_rows, create_own_table, create_table, detach, full_refresh, merge_period,
                                      new_folder, replace_period, stored_period)

__all__ += ["append_rows", "create_own_table", "create_table", "detach", "full_refresh", "merge_period", "new_folder",
            "replace_period", "stored_period"]
