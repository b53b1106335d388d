"""Jobs over stored layers, and the queries that run them from a folder of tables."""
