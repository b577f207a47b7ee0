"""Sources and sinks: landed tables, roster CSV files, exports, dead letters, run history."""
