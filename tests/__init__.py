"""Library tests; set TEST_DATA_DIR to the directory containing the sample tables."""
