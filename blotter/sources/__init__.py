"""I/O for source tables, file formats, stored tables and the shared work directory."""
