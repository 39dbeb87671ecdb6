"""Reading and writing tables: fixed-schema CSV, JDBC, Parquet, versioned publishing."""
