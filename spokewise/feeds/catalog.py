"""Registry that maps feed names to their parsers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, struct

from spokewise.feeds.diagnosis import find_invalid_fields
from spokewise.feeds.dialects import INFORMATION, NETWORK, STATUS, Parser
from spokewise.feeds.lenient import parse_flat
from spokewise.feeds.strict import parse_messages
from spokewise.operators.shaping import union_all
from spokewise.schemas import STATION_COLUMNS

# Feeds mapped to None contain flat messages, with one station per message.
PARSERS = {
    "status": STATUS,
    "info": INFORMATION,
    "coast": NETWORK,
    "inland": NETWORK,
    "flat": None,
    "enriched": None,
}


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union all feeds into one DataFrame, adding a `feed` column with the feed name."""
    return union_all(
        df.select(lit(feed).alias("feed"), "*") for feed, df in feeds.items()
    )


def _parse_flat_messages(messages: DataFrame) -> DataFrame:
    return parse_flat(messages).select(
        *messages.columns,
        lit(None).cast("string").alias("reason"),
        array(struct(*STATION_COLUMNS)).alias("stations"),
    )


def _group_by_parser(feeds: Mapping[str, DataFrame]) -> dict[Parser | None, DataFrame]:
    return {
        parser: union_feeds(
            {feed: df for feed, df in feeds.items() if PARSERS[feed] is parser}
        )
        for parser in dict.fromkeys(PARSERS[feed] for feed in feeds)
    }


def parse_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Parse each feed with its parser and union the messages, adding `reason` and `stations`.

    Station columns missing from a feed are null.
    """
    return union_all(
        parse_messages(messages, parser) if parser else _parse_flat_messages(messages)
        for parser, messages in _group_by_parser(feeds).items()
    )


def explain_rejects(rejects: DataFrame) -> DataFrame:
    """Return one row per invalid field for the `bad_field` messages in a rejects table."""
    bad_field_df = rejects.filter("reason = 'bad_field'")
    feeds = {
        feed: bad_field_df.filter(col("feed") == feed).select(
            "record_id", "raw_payload"
        )
        for feed, parser in PARSERS.items()
        if parser
    }
    return union_all(
        find_invalid_fields(df, parser)
        for parser, df in _group_by_parser(feeds).items()
    )
