"""Writers for versioned tables, dated snapshots, files, workbooks and SQL databases."""
