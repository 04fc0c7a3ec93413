"""Small synthetic corpora, including edge cases common in real data."""

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.frames import create_df

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "label",
    "block",
    "count",
    "copy",
    "item",
    "bin",
    "terms",
    "result",
    "_salt",
    "a.b",
)
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SYLLABLES = "ka lo mi tu ren sa vo ne dil pra".split()


def generate_text(seed, num_words, syllables=SYLLABLES):
    """Generate deterministic random text. Texts with different seeds share no long passages."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def create_documents_df(spark, *rows):
    """Create a DataFrame of (doc_id, text) rows with three partitions."""
    return create_df(spark, "doc_id bigint, text string", *rows).repartition(3)


def with_conflicting_columns(df, *extra_names):
    """Add columns that collide with internal column names, each holding its own name as a literal."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)}
    )


def make_edge_case_rows():
    """Return rows covering null, empty, blank, long and non-Latin texts, duplicates, and null, negative and reused ids."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, "\x00"),
        (904, generate_text("very long", 120_000)),
        (905, "x" * 200_000),
        (906, "Ünïcödé 日本語のテキスト 🙂 текст " * 5),
        (907, generate_text("repeated", 30)),
        (907, generate_text("repeated", 30)),
        (907, generate_text("same id", 30)),
        (None, generate_text("no id", 30)),
        (None, None),
        (-5, generate_text("negative", 30)),
    ]


def read_sample_rows(samples_dir, table, *columns, scale="sf0.001"):
    """Read the given columns of a sample table as a list of tuples."""
    rows = pq.read_table(
        samples_dir / scale / f"{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
