"""DataFrame transforms that Spark does not provide, designed to handle skewed keys."""
