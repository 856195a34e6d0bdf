"""I/O for reading extracts, publishing tables and materializing intermediate results."""
