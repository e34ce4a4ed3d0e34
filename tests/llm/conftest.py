import os
from math import inf, nan
from pathlib import Path

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def small_corpus_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    labels = [(100 + n, 1, 0) for n in range(20)] + [(n, 0, None) for n in range(12)]
    labels += [(100, 1, 0), (None, 1, 1), (101, None, None), (999, 1, 1)]
    vectors = [
        [1, 0],
        [1, 0],
        [2, 0.1],
        None,
        [],
        [0, 0],
        [nan, 1],
        [inf, 1],
        [None, 1],
        [1, 0, 0],
    ]
    embeddings = [(n, vector, 1) for n, vector in enumerate(vectors)] + [
        (20, [1, 0], None),
        (21, [1, 0], 2),
    ]
    return corpus.write_tables(
        tmp_path_factory.mktemp("odd_corpus"),
        corpus.make_edge_case_documents(),
        labels,
        embeddings,
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return corpus.write_tables(tmp_path_factory.mktemp("empty_corpus"), [], [], [])


@pytest.fixture(scope="session", params=["small_corpus_dir", "odd_corpus_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def documents(corpus_dir):
    return corpus.read_document_texts(corpus_dir)
