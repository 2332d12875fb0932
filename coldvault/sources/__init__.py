"""Table stores (Parquet folders, JDBC databases) and table discovery."""
