"""Sources for reading and replaying stored tables, keyed record topics and keyed text files."""
