import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def frame(spark):
    """Documents from (id, text) pairs; the other columns carry names that operators also use."""
    def make(rows):
        rows = [(i, text, "en", "made", len(text or ""), "extra", 0.5) for i, text in rows]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars long, keep_id string, score double")
    return make


#: Made up for the tests: nothing, white space, one long word, ties, and repeats.
ODD_TEXTS = ["", None, " ", "\n\t ", "a", "one two three", "x" * 30_000, "word " * 8_000, "Ünï çödé 中文 😀 " * 9,
             "the same text twice", "the same text twice", "The  same\ttext twice"]


@pytest.fixture(scope="session")
def odd(frame):
    return frame(enumerate(ODD_TEXTS))


@pytest.fixture(scope="session")
def empty(frame):
    return frame([])


@pytest.fixture(scope="session")
def nameless(frame):
    """Rows without an id beside others with the same texts."""
    return frame([(None, "one text that two rows have"), (3, "one text that two rows have"), (None, None), (5, "b")])
