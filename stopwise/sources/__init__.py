"""I/O for tables, CSV deliveries, saved splits and the shared workspace directory."""
