"""I/O for input tables, log files, stored tables and scratch storage."""
