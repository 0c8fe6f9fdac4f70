import pytest

from tests.llm.samples import make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd"), documents=make_edge_case_documents()
    )


@pytest.fixture(params=["odd_dir", "sample_dir"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)
