"""Column expressions. All run in the JVM except the Arrow UDFs for Avro, gzip, PDF and format-preserving
encryption, which have no built-in Spark equivalent."""
