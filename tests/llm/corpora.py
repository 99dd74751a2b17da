"""Small synthetic test corpora. Any profanity is included to test its detection."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, length, lit, when

from tests import made_up

_SYLLABLES = "ba de fi go hu ja ke li mo nu pé ra se ti vö wa xe yo zu an er".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key rank doc row shard group part ids start end spans kept outcome shared node root set label score features "
    "fields quality count n_tokens n_bytes n_words item_id lot word"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "Don't we'll THEY'RE 'r 've''s ?'ll I'd'",
    "a<|endoftext|>b <|endoftext|> <|endof <|ENDOFTEXT|> <|startoftext|>.",
    "Ünïcödé ÀB J\u030c e\u0301. \u0301a İ ẞ ΣΑΣ, 数据处理 ٣٤ ½ \N{VERTICAL TRAFFIC LIGHT}",
    "no\u00a0break\u2003em\u0085next\x1cfile\u200bzero  two   three \n\n\tend  ",
    "nul\0inside \0 \0\0 3.14, 1,000! What?! ...",
    "z" * 3_001,
    "ab " * 700,
]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words, some frequent and many rare."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 2, 2, 3, 4))))
        for _ in range(n_words)
    )
    return " ".join(
        word.title() + rng.choice(".,\n") if rng.random() < 0.1 else word
        for word in words
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with exact and near duplicates, a shared passage, long and edge-case texts, and duplicate or null IDs."""
    rng = random.Random(1)
    originals = [generate_text(rng, rng.randint(1, 300)) for _ in range(30)]
    shared_passage = generate_text(rng, 60)
    base_text = generate_text(rng, 200)
    texts = [
        *originals,
        *originals[:4],
        *(
            replace_random_words(rng, base_text, n_edits)
            for n_edits in (0, 0, 1, 2, 3, 5, 9, 30)
        ),
        *(
            f"{generate_text(rng, 40)} {shared_passage} {generate_text(rng, 9)}"
            for _ in range(6)
        ),
        f"{generate_text(rng, 30_000)} {shared_passage}",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    rows = [(7 * index - 20, text) for index, text in enumerate(texts)]
    unrelated_text = generate_text(rng, 50)
    null_id_rows = [(None, base_text), (None, generate_text(rng, 30)), (None, None)]
    return [
        *rows,
        *rows[:3],
        (rows[5][0], unrelated_text),
        (rows[5][0], unrelated_text),
        *null_id_rows,
    ]


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with partly null metadata and extra columns to expose name collisions."""
    df = made_up.make_df(spark, "doc_id bigint, text string", rows)
    metadata = {
        "lang": when(col("doc_id") % 3 > 0, "en"),
        "source": concat(lit("site"), col("doc_id") % 4),
        "n_chars": when(col("doc_id") % 5 > 0, length("text")).cast("long"),
    }
    docs = df.repartition(n_partitions, "text", "doc_id")
    return docs.withColumns(metadata | dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
