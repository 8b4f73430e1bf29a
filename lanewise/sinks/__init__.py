"""Writers for tables, message topics, databases and time-series stores."""
