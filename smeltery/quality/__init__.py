"""Data quality checks for each warehouse layer."""
