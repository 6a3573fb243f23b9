"""Column expressions. All use Spark built-ins rather than Python UDFs, so data stays in the JVM."""
