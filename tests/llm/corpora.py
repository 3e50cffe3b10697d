"""Small test corpora. All text is synthetic."""

import random
import string

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string"
# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = [
    "id",
    "version",
    "row",
    "spans",
    "size",
    "start",
    "node",
    "stream",
    "odd.name",
]


def random_words(seed, count: int) -> list[str]:
    """Generate a sequence of random words that is specific to the seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def text(seed, count: int) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(random_words(seed, count))


def replace_words(words: list[str], positions, seed=0) -> list[str]:
    """Return a copy of ``words`` with random replacements at the given positions."""
    replacements = dict(zip(positions, random_words(f"edit{seed}", len(positions))))
    return [replacements.get(index, word) for index, word in enumerate(words)]


def make_near_duplicates(seed, length: int, count: int, most_edits: int) -> list[str]:
    """Generate variants of one text, each with 1 to ``most_edits`` words replaced."""
    rng = random.Random(seed)
    base_words = random_words(seed, length)
    edit_positions = (
        rng.sample(range(length), rng.randint(1, most_edits)) for _ in range(count)
    )
    return [
        " ".join(replace_words(base_words, positions, f"{seed}-{index}"))
        for index, positions in enumerate(edit_positions)
    ]


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blanks, duplicates, a reused ID, extreme IDs and unusual characters."""
    first = text("first", 70)
    second = text("second", 70)
    third = text("third", 70)
    return [
        (1000, None),
        (1001, ""),
        (1002, " \t\n\r\n "),
        (1003, "one"),
        (1004, "ONE"),
        (1005, "two words"),
        (1006, first),
        (1006, first),
        (1007, first),
        (1008, second),
        (1008, third),
        (None, second),
        (None, text("nameless", 70)),
        (None, None),
        (-(2**62), "Élan İ ΟΔΟΣ 漢字 😀 no break \x00 \x1c é " * 9),
        (2**62, "élan İ ΟΔΟΣ 漢字 😀 no break \x00 \x1c é " * 9),
    ]


def make_df(spark, rows, schema: str = DOCUMENT_SCHEMA):
    """Create a DataFrame with at most three partitions from the rows."""
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def with_clashing_columns(df, *extra_names: str):
    """Add string columns that collide with internal column names, each holding its own name."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in [*CLASHING_COLUMNS, *extra_names])
    )


def assert_clashing_columns_kept(result) -> None:
    """Assert that the columns added by ``with_clashing_columns`` are unchanged."""
    distinct_rows = (
        result.select(*(f"`{name}`" for name in CLASHING_COLUMNS)).distinct().collect()
    )
    assert [list(row) for row in distinct_rows] == [CLASHING_COLUMNS]


def read_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in a dataset directory as tuples."""
    return as_tuples(pq.read_table(f"{folder}/{table}.parquet", columns=list(columns)))


def as_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))
