"""Column expressions for business rules. All use built-in Spark functions and run in the JVM."""
