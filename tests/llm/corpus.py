"""Small test corpora and related helpers. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

# Names that collide with the operators' intermediate and output columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *"id checksum result repeats row spans label size rank piece decision clean block rule at".split(),
    *("N_WORDS", "score", "offset", "a.b", "two words"),
)


def random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzäé"
) -> str:
    """Generate random words that are unlikely to overlap with those from other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_edge_case_rows() -> list[Row]:
    """Build edge cases: nulls, blanks, duplicate rows and ids, extreme ids, unusual characters, long and periodic text."""
    shared_text = random_text(1, 120)
    long_text = random_text(2, 180_000)
    return [
        (-(2**63), shared_text),
        (1, None),
        (2, ""),
        (3, " \t\r\n "),
        (4, "one"),
        (5, shared_text.upper()),
        (6, random_text(3, 90)),
        (6, random_text(3, 90)),
        (7, random_text(4, 80)),
        (7, f"{random_text(5, 70)} {shared_text}"),
        (None, shared_text),
        (None, random_text(6, 70)),
        (None, None),
        (8, long_text),
        (9, f"{random_text(7, 10)} {long_text[500_000:501_000]} {random_text(8, 10)}"),
        (10, "ab " * 20_000),
        (11, "x" * 50_000),
        (12, "\0   日本語 😀 é́ " * 30),
        (13, shared_text.replace(" ", " \n\t")),
        (2**62, "one"),
    ]


def make_documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a documents DataFrame with three partitions."""
    return spark.createDataFrame(
        spark.sparkContext.parallelize(list(rows), 3), "doc_id long, text string"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of the ``CONFLICTING_COLUMN_NAMES``, with the column name as its value."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_conflicting_columns_preserved(
    rows: Sequence[dict], replaced: Sequence[str] = ()
) -> None:
    """Assert that the conflicting columns are unchanged, except for those replaced by an output column."""
    preserved_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name.lower() not in replaced
    ]
    assert all(row[name] == name for row in rows for name in preserved_columns)


def read_sample_rows(
    data_dir: str,
    table_name: str = "documents",
    columns: Sequence[str] = ("doc_id", "text"),
) -> list[tuple]:
    """Read the given columns of a sample Parquet table as tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def values(rows: Iterable[dict], *names: str) -> list[tuple]:
    """Return the named columns of each row as tuples, sorted deterministically."""
    return sort_rows(tuple(row[name] for name in names) for row in rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in a deterministic, null-safe order."""
    return sorted(rows, key=repr)
