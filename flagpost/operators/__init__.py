"""DataFrame transforms for ingestion and moderation."""
