"""Sources: the landed sales tables, CSV landing folders and their bronze ingest."""
