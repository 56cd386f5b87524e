"""Column expressions. All run in the JVM except the two Arrow UDFs in ``matching``."""
