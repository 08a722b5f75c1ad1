"""Writers: staged outputs, dated snapshots, versioned tables and bulk-load exports."""
