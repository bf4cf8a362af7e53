"""DataFrame-to-DataFrame operators: parsing, joins, counts, sorts and sketches."""
