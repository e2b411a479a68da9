"""Generic DataFrame operators that take column names and thresholds and contain no retail logic."""
