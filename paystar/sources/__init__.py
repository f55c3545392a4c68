"""Sources: landed Parquet tables and raw payroll CSV files."""
