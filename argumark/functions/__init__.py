"""Column expressions built from native Spark functions, or from Arrow UDFs where those are much faster."""
