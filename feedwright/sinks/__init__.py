"""Writers: partitioned files, single-file exports, catalog and JDBC tables."""
