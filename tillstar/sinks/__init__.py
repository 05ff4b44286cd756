"""Sinks for CSV and JSON directories, warehouse tables, and tables updated in place."""
