"""Column-level helpers: literal grammars, number formatting, time buckets
and ordered-series building blocks."""
