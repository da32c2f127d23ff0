"""Column expressions. Every one of them runs inside the JVM."""
