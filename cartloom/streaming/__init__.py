"""Jobs that update tables incrementally, in micro-batches or in batches grouped by arrival time."""
