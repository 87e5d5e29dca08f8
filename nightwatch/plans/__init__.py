"""Warehouse builds, loads and the analytics jobs over the warehouse tables."""
