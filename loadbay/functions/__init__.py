"""Column expressions. Except for `json_fallback`, all use built-in Spark functions and run in the JVM."""
