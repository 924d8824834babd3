"""Data quality checks on landing files and raw records to detect downstream data loss or errors."""
