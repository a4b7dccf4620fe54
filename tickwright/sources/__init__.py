"""I/O for input tables, landing files, exports and the store."""
