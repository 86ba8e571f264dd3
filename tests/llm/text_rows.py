import os
import random

import pytest

SCHEMA = "doc_id bigint, text string, source string"


def prose(seed: int, words: int) -> str:
    """Invented words, alike for the same seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Made-up documents: copies, near copies, repeated rows and ids, nulls, empty, short, long and multi-byte texts."""
    base = prose(1, 120)
    rows = [(k, prose(k + 10, 30 + 7 * k), "web") for k in range(20)]
    rows += [(30, base, "web"), (31, base, "news"), (32, base + " extra", None), (33, prose(2, 40) + " " + base[:300], "web"), (34, prose(3, 3000), "web")]
    rows += [(35, None, "web"), (36, "", "web"), (37, " \n\t ", "web"), (38, "one", "web"), (39, "two words", "web"), (40, "two words", "web")]
    rows += [(41, "日本語 " * 60, None), (42, "é\n" * 80, "web"), (None, "no id at all here", "web"), (None, base, None), (30, base, "web"), (30, prose(4, 50), "web")]
    return rows


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder with tokenizer files")
    return folder
