"""Generic DataFrame operators that take key and column names as arguments and work on any keyed table."""
