import pytest

from tests.llm.corpus import make_document_rows, make_edge_case_documents, write_corpus

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    """Write a corpus whose three tables have edge-case rows and extra columns with conflicting names."""
    labels = [
        (0, 1, 1),
        (1, None, 0),
        (4, 1, None),
        (None, 1, 1),
        (16, 1, 0),
        (16, 1, 1),
        (40, 0, 0),
        (999, 1, 1),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [NAN, 1.0],
        [-INFINITY, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 2]),
        (2, [1, 1]),
        (4, [-1, 0]),
        (4, [3e38, 0]),
        (-50, [0, 1e-40]),
    ]
    vector_rows = [
        *valid_rows,
        (None, [1, 0]),
        *((50 * i, vector) for i, vector in enumerate(invalid_vectors, start=1)),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        clashing=True,
        documents=make_document_rows(make_edge_case_documents()),
        labels=labels,
        embeddings=[(*row, None) for row in vector_rows],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def sample_corpus(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(params=["odd_corpus", "empty_corpus", "sample_corpus"])
def any_corpus(request):
    return request.getfixturevalue(request.param)
