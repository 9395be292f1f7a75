"""Seeded shuffling of rows within each source, shared by mixing and sharding."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from spokewise.llm.ordering import with_rank
from spokewise.llm.rows import row_field


def shuffle_within_source(
    keyed_df: DataFrame, source_col: str, id_col: str, seed: int
) -> DataFrame:
    """Rank the rows from `wrap_with_key` in pseudorandom order within each source.

    Returns `key`, `source` as a string, the row's `rank` and the source's row count as `size`.
    The order depends only on the seed and the ids, not on how the input is partitioned.
    """
    sort_keys = keyed_df.select(
        "key",
        row_field(source_col).cast("string").alias("source"),
        xxhash64(lit(seed), row_field(id_col)).alias("shuffled"),
    )
    return with_rank(sort_keys, "source", ["shuffled", "key"]).drop("shuffled")
