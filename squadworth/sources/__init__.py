"""Read sources (Parquet, CSV files, delivered CSV lines, streams) and publish result tables."""
