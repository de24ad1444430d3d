"""Data sources and sinks: the commit API, the raw store, input tables and the warehouse."""
