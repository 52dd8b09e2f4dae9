"""Table access: parquet inputs, dataset versions and versioned table writes."""
