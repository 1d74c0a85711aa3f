"""Small test corpora. All words and texts are synthetic."""

import os
import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from newstide.llm.queries import TOKENIZER_MODEL
from tests.frames import create_df

TOKENIZER_MODEL_PATH = Path(os.environ.get("TOKENIZER_DIR", ""), TOKENIZER_MODEL)
BLANK_TEXTS = [None, "", " \t\r\n\v\f"]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "id_key",
    "text_key",
    "words",
    "node",
    "block",
    "shard",
    "score",
    "label",
    "start",
    "a.b",
]

_SYLLABLES = ["ba", "ke", "mi", "no", "ru", "sa", "te", "vi", "lö", "zu", "pé", "da"]


class ProseGenerator:
    """Generate random text in which repeated word 5-grams are extremely unlikely."""

    def __init__(self, seed: int):
        self.chance = Random(seed)

    def words(self, n: int) -> list[str]:
        return [
            "".join(self.chance.choices(_SYLLABLES, k=self.chance.randint(1, 4)))
            for _ in range(n)
        ]

    def text(self, n: int) -> str:
        return " ".join(self.words(n))

    def sentences(self, n: int) -> str:
        return " ".join(
            f"{self.text(self.chance.randint(4, 14)).capitalize()}." for _ in range(n)
        )

    def edited(self, text: str, n: int) -> str:
        """Return the text with ``n`` randomly chosen words replaced."""
        words = text.split(" ")
        for i in self.chance.sample(range(len(words)), n):
            words[i] = f"x{self.chance.randrange(10**6)}"
        return " ".join(words)


def generate_quality_samples(seed: int, n: int) -> list[tuple[str, int]]:
    """Generate ``(text, label)`` rows, labelled 1 for prose and 0 for four kinds of low-quality text."""
    generator = ProseGenerator(seed)
    corruptions = [
        lambda words: " | ".join(words),
        lambda words: "!! ".join(words).upper(),
        lambda words: " ".join(words[:2] * len(words)),
        lambda words: " ".join(f"{word}{i * 7919}" for i, word in enumerate(words)),
    ]
    sizes = [generator.chance.randint(4, 40) for _ in range(n)]
    return [
        (
            (generator.sentences(s), 1)
            if i % 3
            else (corruptions[i % 4](generator.words(9 * s)), 0)
        )
        for i, s in enumerate(sizes)
    ]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows and add all ``CONFLICTING_COLUMNS``."""
    docs_df = create_df(spark, "doc_id long, text string", rows).repartition(
        num_partitions
    )
    return docs_df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
