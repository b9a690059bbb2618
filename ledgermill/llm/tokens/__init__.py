"""Compressed shards of token ids that support random access, counting and search without full decoding."""

from ledgermill.llm.tokens.shards import TokenShards, write_token_shards

__all__ = ["TokenShards", "write_token_shards"]
