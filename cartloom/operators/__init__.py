"""Generic distributed DataFrame algorithms, independent of the marketplace tables."""
