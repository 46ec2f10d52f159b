"""Data quality checks, audits and profiles. They report on the data and never modify their input tables."""
