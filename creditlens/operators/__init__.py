"""DataFrame transforms: population, windows, versions, joins and accuracy ratios."""
