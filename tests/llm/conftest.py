"""Workers import the library too; rows for all tests, with odd ones among them."""

import os
import random
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])

SCHEMA = "doc_id long, text string, source string, lang string, key long, size string, n_words string"


def made_up_rows() -> list[tuple]:
    """Invented prose: exact and near copies, shared passages, very short, long, empty and null texts, nulls anywhere."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choice("abcdeinorst") for _ in range(draw.randint(2, 7))) for _ in range(400)]
    prose = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    passage, texts = prose(60), []
    for i in range(60):
        words = prose(draw.choice([1, 3, 5, 30, 80, 200]))
        if i % 6 == 0:
            words[len(words) // 2 : len(words) // 2] = passage
        texts.append(" ".join(words))
        if i % 5 == 0:
            texts += [texts[-1]] * 3
        if i % 4 == 0:
            near = words[:]
            near[draw.randrange(len(near))] = "changed"
            texts.append("\n".join(near).upper())
    texts += [None, None, "", " \t\n", "é ü 漢字 かな, ok", " ".join(prose(4000)), "one two " * 40]
    return [(i, t, draw.choice(["a", "b", "B", None]), draw.choice(["x", None]), None, "s", "w") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def rows():
    return made_up_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows as a table; key, size and n_words clash with names that the operators use themselves."""
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
