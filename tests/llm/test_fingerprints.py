import xxhash
from pyspark.sql.functions import col

from spokewise.llm.fingerprints import (
    compare_versions,
    fingerprint,
    paragraph_digests,
    peel,
    deserialize_sketch,
    subtract_sketches,
)
from tests.llm.corpus import with_clashing_columns

SCHEMA = "doc_id long, old string, new string"


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def digests(text):
    paragraphs = {line.strip() for line in (text or "").encode().split(b"\n")} - {b""}
    return {
        int.from_bytes(xxhash.xxh64_digest(para, 42), signed=True)
        for para in paragraphs
    }


def compare_old_and_new(df):
    return compare_versions(
        df, *(paragraph_digests(col(side)) for side in ("old", "new"))
    )


def test_recovers_diffs_of_any_size(spark):
    pairs = [
        (1, None, ""),
        (2, " \n\t\n", "one"),
        (3, "a\nb\nb", "b\r\n\n a "),
        (4, make_paragraphs(range(3000)), make_paragraphs(range(2, 3001))),
        (5, make_paragraphs(range(2000)), make_paragraphs(range(1500, 4000))),
        (6, "é\n漢字", "漢字"),
        (6, "é\n漢字", "漢字"),
        (None, "gone", None),
        *(
            (100 + n, make_paragraphs(range(n)), make_paragraphs(range(n // 2, 2 * n)))
            for n in range(60)
        ),
    ]
    actual = compare_old_and_new(
        with_clashing_columns(spark.createDataFrame(pairs, SCHEMA))
    ).collect()
    digest_sets = [(doc_id, digests(old), digests(new)) for doc_id, old, new in pairs]
    expected = [
        (
            doc_id,
            sorted(a - b),
            sorted(b - a),
            len(a & b) / len(a | b) if a | b else 1.0,
        )
        for doc_id, a, b in digest_sets
    ]
    assert sorted((row[:4] for row in actual), key=str) == sorted(expected, key=str)
    attempts = {row.doc_id: row.attempts for row in actual}
    assert attempts[4] == 1 and attempts[5] >= 5


def test_recovers_small_diff_from_stored_fingerprints_alone(spark):
    old = make_paragraphs(range(500))
    new = make_paragraphs(range(3, 502))
    df = spark.createDataFrame([(1, old, new), (2, old, "")], SCHEMA)
    fingerprints = {
        side: fingerprint(paragraph_digests(col(side))) for side in ("old", "new")
    }
    stored_df = df.withColumns(fingerprints)
    sketches = (deserialize_sketch(col(side)) for side in ("old", "new"))
    small, large = (
        row[0] for row in stored_df.select(peel(subtract_sketches(*sketches))).collect()
    )
    assert small.complete and not large.complete
    assert set(small.removed) == digests(old) - digests(new)
    assert set(small.added) == digests(new) - digests(old)


def test_empty_input_returns_no_rows(spark):
    assert compare_old_and_new(spark.createDataFrame([], SCHEMA)).count() == 0
