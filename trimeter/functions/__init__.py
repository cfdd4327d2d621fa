"""Column expressions composed from Spark built-in functions, so they all run in the JVM."""
