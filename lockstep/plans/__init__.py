"""Named jobs over the customer and claims tables, each a function of (spark, data_dir)."""
