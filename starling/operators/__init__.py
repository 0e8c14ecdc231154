"""DataFrame-to-DataFrame building blocks: star, snowflake, merges, checks, marts, reports."""
