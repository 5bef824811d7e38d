"""Sources and sinks: declared-schema tables, report payloads, report reader, JDBC, snapshots and logs."""
