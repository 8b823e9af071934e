"""Incremental maintenance of the latest-sale views as sales arrive as a stream."""
