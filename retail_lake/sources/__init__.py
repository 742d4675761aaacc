"""Reading and writing the lake's zones, and landing data from external sources."""
