"""I/O for stored tables, text files, published outputs and scratch storage."""
