"""Writers: keyed input tables, partitioned result tables and JDBC export."""
