"""Feed schemas, validated readers and stored-table sinks."""

from assetlake.sources.feeds import FeedSchemaError, Feeds, read_feed
from assetlake.sources.schemas import FEED_SCHEMAS, feed_key

__all__ = ["FeedSchemaError", "Feeds", "read_feed", "FEED_SCHEMAS", "feed_key"]
