"""Writers: the versioned file warehouse, audit rows, profile reports and partitioned files."""
