"""Sources and sinks: raw tables, CSV, workbooks, JDBC and the clean-table store."""
