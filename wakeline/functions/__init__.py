"""Column functions. All run in the JVM except the ID UDF."""
