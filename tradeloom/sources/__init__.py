"""Table and record readers, batch and streaming."""
from tradeloom.sources.tables import (RECORD_KEY, RECORD_SCHEMA, SERIES_REQUEST_SCHEMA,
                                      SUBSCRIPTION_SCHEMA, TICKER_RESPONSE_SCHEMA, TRADE_COLUMNS,
                                      TRADE_SCHEMA, distinct_records, read_records, read_table,
                                      read_trades, stream_records, stream_table, table_path)

__all__ = ["RECORD_KEY", "RECORD_SCHEMA", "SERIES_REQUEST_SCHEMA", "SUBSCRIPTION_SCHEMA",
           "TICKER_RESPONSE_SCHEMA", "TRADE_COLUMNS", "TRADE_SCHEMA", "distinct_records",
            "read_records", "read_table", "read_trades", "stream_records", "stream_table",
           "table_path"]
