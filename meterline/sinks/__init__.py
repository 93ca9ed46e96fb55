"""Writers: files, catalog tables and JDBC databases."""
