"""Column expressions. Everything here is evaluated row by row inside the JVM."""
