"""Jobs over the conference feeds, each a function of (spark, data folder)."""
