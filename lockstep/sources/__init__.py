"""Where rows come from and go to: versioned Parquet tables, JDBC ranges, file listings."""
