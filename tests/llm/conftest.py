import pytest
import tokenizers

from duebook.llm.queries import BYTE_VOCABULARY
from duebook.llm.tokenizer import load_tokenizer, vocabulary_file
from tests.llm.support import EDGE_CASE_TEXTS, make_document, read_corpus, write_corpus


@pytest.fixture(scope="session")
def byte_tokenizer():
    return load_tokenizer(vocabulary_file(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def byte_library():
    return tokenizers.Tokenizer.from_file(vocabulary_file(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def mixed_rows(small_dir):
    """Return the sample documents plus edge cases."""
    edge_cases = [
        make_document(10**12 + index, text, source=None)
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return read_corpus(small_dir) + edge_cases


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory, mixed_rows):
    return write_corpus(tmp_path_factory.mktemp("mixed-corpus"), mixed_rows)


@pytest.fixture(scope="session")
def no_documents_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])
