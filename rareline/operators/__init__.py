"""DataFrame building blocks: dedup, joins, preparation, profiles,
ranking, sampling, features, models, evaluation and reports."""
