"""DataFrame-to-DataFrame jobs over the records, categories and bookmark tables."""
