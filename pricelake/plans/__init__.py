"""Jobs of (spark, tables_root) that wire operators to the stored tables."""
