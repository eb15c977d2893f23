"""Sources and sinks: raw tables, landed CSV files, atomic table publishing."""
