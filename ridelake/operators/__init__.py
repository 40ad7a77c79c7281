"""DataFrame-to-DataFrame steps of the trip jobs and the table load strategies."""
