"""Data sources and storage: declared schemas, CSV files, warehouse tables and scratch space."""
