"""Small synthetic corpora and reference implementations for the text operator tests."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.sources.tables import literal_frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ka lo mi ra te su no vé bi do".split()

# Column names the operators use internally, added to inputs to test for name collisions.
COLLIDING_COLUMNS = (
    "row kept score key range content digest node bucket cell root group x ids length start offset "
    "position spans word n identity distance counts _salt a.b"
).split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_LOWER_CASE))


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences and lines of synthetic words, with short words recurring most often."""
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=n_words)
    return "".join(map(str.__add__, words, separators)).strip()


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty, blank and very long texts, ties, and duplicate rows and keys."""
    rng = random.Random(1)
    typical_text = generate_text(rng, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, typical_text),
        (4, typical_text),
        (5, typical_text),
        (None, typical_text),
        (None, generate_text(rng, 30)),
        (6, generate_text(rng, 12_000)),
        (7, "x" * 5_000),
        (7, "Ünï\u00a0cödé 漢字 😀 e\u0301 İ ΟΔΟΣ\x00\x1c\x85 it's <|endoftext|> 12,5"),
        (-8, "One"),
    ]


def documents(spark: SparkSession, records: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples, plus colliding columns."""
    rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in records
    ]
    extra_columns = (F.lit(7).alias(name) for name in COLLIDING_COLUMNS)
    return (
        literal_frame(spark, rows, DOCUMENTS_SCHEMA)
        .select("*", *extra_columns)
        .repartition(3)
    )


def write_corpus_folder(docs_df: DataFrame, path: object, **tables: DataFrame) -> str:
    for name, df in {"documents": docs_df, **tables}.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)
