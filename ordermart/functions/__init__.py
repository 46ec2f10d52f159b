"""Row-level expressions using built-in Spark functions. All are independent of the session time zone."""
