import os
from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from linegauge.llm.tokenizing import DEFAULT_TOKENIZER


@pytest.fixture(scope="package")
def encode() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that passes the full text directly to the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
