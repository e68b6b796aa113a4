"""Column expressions: type mapping, datetimes, JSON rows, replies and text matching."""
