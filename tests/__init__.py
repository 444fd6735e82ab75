"""Library tests. Sample tables are read from the folder set in TEST_DATA_DIR."""
