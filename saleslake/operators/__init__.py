"""DataFrame-to-DataFrame operators: cleaning, deduplication, geography, measures, ranks and periods."""
