"""Reading inputs, catalog tables with one-partition overwrites, and CSV landing."""
