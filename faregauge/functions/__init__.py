"""Column expressions: typing text, calendar lookups, trip time parts, keys, cent ratios, display text."""
