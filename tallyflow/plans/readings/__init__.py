"""Jobs that process raw sensor readings."""
