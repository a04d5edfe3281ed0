"""Tests for the library. Sample data is read from the folder set in ``TEST_DATA_DIR``."""
