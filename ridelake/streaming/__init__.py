"""Trip messages on Structured Streaming: publish, decode, window and upsert."""
