"""Training-corpus preparation: language, quality, deduplication, redaction, token counts and packing."""
