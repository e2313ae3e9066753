"""The sales mart: a fact table and its dimensions, with full and incremental loads."""
