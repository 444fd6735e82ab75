"""Column expressions using Spark built-ins. Invalid input returns null instead of raising."""
