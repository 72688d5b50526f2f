"""Feed readers and storage for tables and query results."""
