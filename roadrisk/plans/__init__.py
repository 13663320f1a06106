"""Named jobs and queries taking (spark, base_dir)."""
