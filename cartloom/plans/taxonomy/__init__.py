"""Roll up leaf categories into groups based on co-purchases."""
