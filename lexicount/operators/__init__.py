"""DataFrame operators: tokens, counts, rankings and statistics."""
