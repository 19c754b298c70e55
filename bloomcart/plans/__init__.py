"""Jobs: operators composed over the shop's tables, each a function of (spark, tables_dir)."""
