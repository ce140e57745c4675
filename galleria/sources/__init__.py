"""Reading and writing catalogue tables: files, typed tables and JDBC."""
