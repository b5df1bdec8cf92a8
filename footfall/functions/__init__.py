"""Column expressions for parsing logs. Only Spark built-ins are used, so rows never leave the JVM."""
