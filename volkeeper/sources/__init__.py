"""Table sources and sinks: input directories, landing zone listings and the versioned store."""
