"""Models for imputing missing place attributes, clustering localities, and semantic search."""
