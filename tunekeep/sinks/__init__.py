"""Writers for reports, quarantines, snapshots, change scripts and appends."""
