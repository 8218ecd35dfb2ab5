"""DataFrame-to-DataFrame steps: current rows, facts, ranking, candidates, quality checks, joins."""
