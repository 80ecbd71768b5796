"""DataFrame -> DataFrame building blocks: cleansing, marts, upserts, quality
rules and alarm windows."""
