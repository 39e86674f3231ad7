"""Sources: capture folders, snapshot archives, delimited and fixed-width text, JDBC."""
