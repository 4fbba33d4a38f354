"""Sources and sinks: tables, landed CSV files, CSV folders and published results."""
