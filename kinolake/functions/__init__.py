"""Column expressions. All of them are built from functions that run inside the JVM."""
