"""Structured Streaming jobs."""

from cohortkit.streaming.mentions import (mention_stream, read_mentions, read_text_stream,
                                          run_mention_stream, start_mention_stream)

__all__ = ["mention_stream", "read_mentions", "read_text_stream", "run_mention_stream",
           "start_mention_stream"]
