"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_sample_data_dir

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "count",
    "key",
    "node",
    "bucket",
    "line",
    "line_nos",
    "words",
    "score",
    "label",
    "start",
    "bits",
)

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu ñá ße ør".split()
)


def make_random_text(seed: int, n_words: int, vocabulary: int | None = None) -> str:
    """Generate random words, sampling from a fixed vocabulary of size ``vocabulary`` if given."""
    rng = random.Random(seed)

    def make_word(word_rng: random.Random) -> str:
        return "".join(word_rng.choices(_SYLLABLES, k=word_rng.randint(2, 4)))

    return " ".join(
        make_word(random.Random(rng.randrange(vocabulary)) if vocabulary else rng)
        for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply ``n_edits`` random character insertions, deletions or substitutions to the text."""
    rng, chars = random.Random(seed), list(text)
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(chars)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        chars[pos : pos + n_deleted] = rng.choices("abcdefghij", k=n_inserted)
    return "".join(chars)


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with extra columns that collide with the operators' internal column names."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty and blank texts, a null ID, a duplicate row, and an ID with conflicting texts."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\x0b\x0c\r"),
        (None, make_random_text(-4, 30)),
        (-5, make_random_text(-5, 60)),
        (-5, make_random_text(-5, 60)),
        (-6, "a first version"),
        (-6, "the second version"),
        (2**62, "Ünï CODE \x00 \x1c 😀 梦 x"),
    ]


def texts_by_id(rows: Iterable[tuple[int | None, str | None]]) -> dict[int, str]:
    """Map each non-null ID to its maximum text (null becomes empty), as the cross-document operators do."""
    texts: dict[int, str] = {}
    for doc_id, text in rows:
        if doc_id is not None:
            texts[doc_id] = max(text or "", texts.get(doc_id, ""))
    return texts


def load_sample_rows(
    table_name: str = "documents", scale: str = "sf0.01"
) -> list[tuple]:
    """Load the first two columns of a sample table as tuples."""
    return list(
        zip(
            *pq.read_table(f"{get_sample_data_dir(scale)}/{table_name}.parquet")
            .select([0, 1])
            .to_pydict()
            .values()
        )
    )
