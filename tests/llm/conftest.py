import pytest

from citeloom.llm.encoding import Encoder, resolve_tokenizer_path
from citeloom.llm.queries import BYTE_TOKENIZER
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df
from tests.support import table


@pytest.fixture(scope="session")
def encoder(spark) -> Encoder:
    return Encoder(spark, resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def odd_corpus(spark):
    return make_corpus_df(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_corpus(spark):
    return make_corpus_df(spark, [])


@pytest.fixture(scope="session")
def stored_rows(data_dir) -> list[tuple[int, str]]:
    return [(row["doc_id"], row["text"]) for row in table(data_dir, "documents")]
