"""DataFrame operators: corpus selection, cleaning, vectors, joins and estimates."""
