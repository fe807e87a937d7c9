"""Text preprocessing for language-model training: extraction, filtering, deduplication and mixing."""
