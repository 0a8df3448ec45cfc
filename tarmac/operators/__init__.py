"""DataFrame-to-DataFrame operators: cleaning, joins, statistics, windows,
splits, features, evaluation and models."""
