"""Jobs that publish a single model, build the whole warehouse, or run end to end from CSV exports."""
