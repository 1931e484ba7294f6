"""Multi-table runs: the lazily built warehouse, batch writes, snapshots and the SQL layer."""
