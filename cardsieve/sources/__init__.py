"""Sources and sinks: the change feed, CSV history, Parquet and database tables, models and chat."""
