"""Pseudonymization of PII with same-type surrogates derived from a secret key.

Masks such as `<EMAIL>` teach a model to generate masks and make entities indistinguishable. A
surrogate resembles the value it replaces: a woman's name stays a woman's name in the same script,
and a phone number keeps its format. All mentions of an entity in the corpus get the same surrogate,
and different entities get different ones.
"""

import hashlib
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    lit,
    sha2,
    sort_array,
    struct,
    when,
    zip_with,
)

from spokewise.llm import entities
from spokewise.llm.lookalikes import (
    lookalike,
    substitute_given_name,
    match_mention_format,
)
from spokewise.llm.rows import row_field, wrap_with_key, unwrap_rows
from spokewise.operators.shaping import union_all
from spokewise.session import materialize

# Number of attempts that preserve an entity's exact format. Later attempts gradually relax it.
EXACT_ATTEMPTS = 6
MAX_ATTEMPTS = 64


def assign_surrogates(entities_df: DataFrame, secret_key: str) -> DataFrame:
    """Assign a unique `surrogate` to each distinct (`kind`, `entity`, `gender`).

    Known given names are permuted. For any other entity, candidates are generated from the secret
    key until one is neither a real entity in the corpus nor already assigned. If several entities
    collide on a candidate, it goes to the one that sorts first.
    """
    kind, entity = col("kind"), col("entity")
    permuted = entities_df.withColumn(
        "surrogate", when(kind == "name", substitute_given_name(entity, secret_key))
    )
    assigned = [permuted.filter("surrogate IS NOT NULL")]
    pending = permuted.filter("surrogate IS NULL")
    real_values = entities_df.select("kind", entity.alias("surrogate"))
    key_digest = hashlib.sha256(secret_key.encode()).hexdigest()
    build_candidate = cache(
        partial(lookalike, kind, entity, col("gender"), col("seed"))
    )

    for attempt in range(MAX_ATTEMPTS):
        if pending.isEmpty():
            return union_all(assigned).select("kind", "entity", "surrogate")
        seed = sha2(concat_ws("\n", lit(f"{key_digest} {attempt}"), kind, entity), 256)
        format_slack = max(0, attempt + 1 - EXACT_ATTEMPTS)
        seeded = pending.select("kind", "entity", "gender", seed.alias("seed"))
        candidates = materialize(
            seeded.withColumn("surrogate", build_candidate(format_slack)).drop("seed")
        )
        reserved = union_all([real_values, *assigned]).select("kind", "surrogate")
        deduplicated = candidates.groupBy("kind", "surrogate").agg(
            F.min("entity").alias("entity")
        )
        assigned.append(
            materialize(deduplicated.join(reserved, ["kind", "surrogate"], "left_anti"))
        )
        pending = candidates.join(assigned[-1], ["kind", "entity"], "left_anti")
    raise ValueError(f"the corpus leaves no free values of kind {pending.first().kind}")


def replace_personal_data(
    docs: DataFrame, secret_key: str, text_col: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """Replace PII in each row's text with surrogates, adding `n_replaced` and `replaced_kinds`.

    Covers names, street, email and IP addresses, phone, card, bank account and social security
    numbers, and secrets. The result is deterministic for a given corpus and `secret_key`. Anyone
    with the key, or the job's query plans, can test guesses about the original values.

    Null, empty and PII-free texts are unchanged, and long texts are scanned in full. Duplicate rows
    and rows with a duplicate or null id are all kept. Input columns with the same names as the two
    added columns are replaced. Empty input gives an empty result.
    """
    if not secret_key:
        raise ValueError("the key must not be empty")
    keyed_df = wrap_with_key(docs, id_col)
    matches = materialize(
        entities.matches(keyed_df.select("key", row_field(text_col).alias("text")))
    )
    mentions = matches.filter("kind IS NOT NULL")
    entities_df = mentions.groupBy("kind", "entity").agg(
        F.min("gender").alias("gender")
    )
    surrogates = assign_surrogates(materialize(entities_df), secret_key)

    replacement = concat(
        "lead", match_mention_format(col("kind"), col("value"), col("surrogate"))
    )
    replaced_mentions = mentions.join(surrogates, ["kind", "entity"]).withColumn(
        "new", replacement
    )
    non_pii_matches = matches.filter("kind IS NULL").withColumn("new", col("value"))
    edits = (
        union_all([replaced_mentions, non_pii_matches])
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("place", "new")))["new"].alias("new"),
            F.max("has_people").alias("has_people"),
            count("kind").alias("n_replaced"),
            sort_array(collect_set("kind")).alias("replaced_kinds"),
        )
    )

    gaps = entities.split_around_matches(row_field(text_col), col("has_people"))
    spliced = array_join(
        zip_with(gaps, "new", lambda gap, new: concat_ws("", gap, new)), ""
    )
    text = when(col("new").isNull(), row_field(text_col)).otherwise(spliced)
    columns = (
        (text if name == text_col else row_field(name)).alias(name)
        for name in docs.columns
    )
    pseudonymized = keyed_df.join(edits, "key", "left").select(
        struct(*columns).alias("row"),
        coalesce("n_replaced", lit(0)).alias("n_replaced"),
        coalesce("replaced_kinds", array().cast("array<string>")).alias(
            "replaced_kinds"
        ),
    )
    return unwrap_rows(pseudonymized, "n_replaced", "replaced_kinds")
