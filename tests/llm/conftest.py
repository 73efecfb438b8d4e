import os

import pytest
from tokenizers import Tokenizer

from tests.support import configured


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


@pytest.fixture(scope="session")
def encode(tokenizer):
    return lambda text, eos_id: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


@pytest.fixture
def tiny_batches(spark):
    """Use a small Arrow batch size so that runs of rows and files span batch boundaries."""
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield
