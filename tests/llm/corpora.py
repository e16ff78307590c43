"""Helpers for building small synthetic test corpora."""

import random
import string
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from motionlake.llm.corpus import arrow_schema
from motionlake.llm.tables import SCHEMAS

Texts = dict[int, str | None]

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ONE",
    "É é ß İ K ſ",
    "no break wide\x1cseparator\x85next line",
    "nul\x00byte nul\x00byte\x00",
    "語語語 🙂🙂 ▁under▁ <s> </s> <|endoftext|>",
    "12345 67890 ...",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    bucket carried chance copy digest first hash kept label n n_bytes n_copies n_lines n_words node
    owned paths score shingles size spans start stratum words
""".split()


def words(seed: int | str, n_words: int) -> list[str]:
    """Generate a deterministic sequence of random words specific to ``seed``."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase + "éß"
    return ["".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(n_words)]


def make_text(seed: int | str, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    """Apply up to ``n_edits`` random word substitutions, deletions or insertions."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randint(0, 1)] = words(
            rng.getrandbits(40), rng.randint(0, 1)
        )
        tokens = tokens or ["gone"]
    return " ".join(tokens)


def assign_doc_ids(texts: Iterable[str | None], seed: int = 0) -> Texts:
    """Assign unique random IDs from a range that includes negatives and values beyond 32 bits."""
    texts = list(texts)
    return dict(
        zip(random.Random(seed).sample(range(-(2**35), 2**40), len(texts)), texts)
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    rows = pa.Table.from_pylist(list(rows), arrow_schema(SCHEMAS[table_name]))
    return spark.createDataFrame(rows).coalesce(3)


def documents(
    spark: SparkSession, texts: Texts, **columns: Mapping[int, object]
) -> DataFrame:
    """Build a ``documents`` DataFrame. Column values are keyed by doc ID and default to null."""
    return table(spark, "documents", _make_rows(texts, columns))


def make_dirty_documents(
    spark: SparkSession, texts: Texts, **columns: Mapping[int, object]
) -> DataFrame:
    """Build ``documents`` with every fifth row duplicated, null IDs and conflicting column names."""
    rows = _make_rows(texts, columns)
    rows += rows[::5] + [row | {"doc_id": None} for row in rows[1::7]]
    return table(spark, "documents", rows).withColumns(
        {name: lit("x") for name in CONFLICTING_COLUMNS}
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect ``columns`` keyed by ``doc_id``, asserting that duplicate IDs have equal values."""
    values_by_id = {}
    for row in df.toArrow().to_pylist():
        values = tuple(row[name] for name in columns)
        assert values_by_id.setdefault(row["doc_id"], values) == values
    return values_by_id


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _make_rows(texts: Texts, columns: Mapping[str, Mapping[int, object]]) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text}
        | {name: x.get(doc_id) for name, x in columns.items()}
        for doc_id, text in texts.items()
    ]
