"""A PySpark warehouse for marketplace orders that builds a tested star schema and reports from CSV exports."""
