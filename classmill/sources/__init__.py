"""I/O for catalog tables, table folders, raw input files and the tracking store."""
