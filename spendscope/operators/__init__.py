"""DataFrame operators: cleaning, joins, summaries, rankings and facts."""
