"""DataFrame-to-DataFrame operators: keyed aggregation, ranking, sketches, baskets."""
