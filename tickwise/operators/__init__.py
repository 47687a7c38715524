"""DataFrame -> DataFrame operators, one module per stage of the feed."""
