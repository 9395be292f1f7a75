"""The operators with production settings, as functions of `(spark, data_dir)`.

`data_dir` contains `documents` (doc_id, text, lang, source), `embeddings` (vec_id, embedding) and
`conversations` (conv_id, turn, role, text), each as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, lower, lpad

from spokewise.llm.chat import format_conversations
from spokewise.llm.language_id import identify_languages, learn_languages
from spokewise.llm.lm_scoring import score_documents, train_language_model
from spokewise.llm.mixing import mix_sources, count_rows_by_source, tempered_weights
from spokewise.llm.sharding import assign_shards
from spokewise.llm.simhash import assign_near_duplicate_groups
from spokewise.llm.surrogates import replace_personal_data
from spokewise.llm.top_k import quantize, top_k_search
from spokewise.sources.tables import repartition_if_small, table_path

SHARDS = 24
RECORD_HEADER_BYTES = 8
SURROGATE_KEY_SETTING = "spark.spokewise.surrogateSecret"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, id_col: str
) -> DataFrame:
    path = table_path(data_dir, name)
    return repartition_if_small(spark.read.parquet(path), path, id_col)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents", "doc_id")


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate secret. The default is public, so use it only for testing."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "public trial key")


def _in_fold(n_folds: int, fold: int) -> Column:
    doc_fold = crc32(col("doc_id").cast("string")) % n_folds
    return doc_fold.eqNullSafe(fold)


def tempered_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to the same row count, weighting each source by the square root of its size."""
    docs = read_documents(spark, data_dir)
    row_counts = count_rows_by_source(docs)
    return mix_sources(
        docs, tempered_weights(row_counts), total_rows=sum(row_counts.values())
    )


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its PII and secrets replaced by surrogates."""
    replaced = replace_personal_data(
        read_documents(spark, data_dir), get_surrogate_key(spark)
    )
    return replaced.select("doc_id", "text", "n_replaced", "replaced_kinds")


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position, size and checksum in 24 shards balanced by row count."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    return assign_shards(read_documents(spark, data_dir), SHARDS).select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and its group's minimum id, at Hamming distance <= 3."""
    groups = assign_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(10, 0)
    scores = score_documents(docs, train_language_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as one training text that ends with an assistant message."""
    return format_conversations(
        spark.read.parquet(table_path(data_dir, "conversations"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 75% of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(4, 2)
    predictions = identify_languages(docs, learn_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for each embedding id divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings", "vec_id")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def build_piece_manifest(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with a checksum in place of their token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
