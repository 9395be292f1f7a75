"""Serialization of poll response envelopes and flat station messages."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, lit, struct, to_json

from spokewise.functions.clock import epoch_millis
from spokewise.schemas import PUBLISHED_COLUMNS

# Consumers expect this exact envelope format, including whitespace.
ENVELOPE_TEMPLATE = (
    '{"metadata": {"producer_id": "%s", "size": %d, "message_id": "%s", "ingestion_time": %d}, '
    '"payload": %s}'
)


def build_envelope(
    body: Column,
    producer_id: Column,
    size: Column,
    message_id: Column,
    polled_at: Column,
) -> Column:
    """Wrap a response body in a metadata envelope. A null size is written as -1.

    The body is not validated or escaped, so the archive preserves exactly what the source sent.
    """
    return format_string(
        ENVELOPE_TEMPLATE,
        producer_id,
        coalesce(size, lit(-1)),
        message_id,
        epoch_millis(polled_at),
        coalesce(body, lit("null")),
    )


def build_flat_message() -> Column:
    """Serialize the nine station columns as single-line JSON, omitting null fields."""
    return to_json(struct(*PUBLISHED_COLUMNS), {"ignoreNullFields": "true"})
