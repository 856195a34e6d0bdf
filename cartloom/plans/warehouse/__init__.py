"""The star schema: loading, cleaning, views and quality checks."""
