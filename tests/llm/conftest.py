import pytest
from tokenizers import Tokenizer

from kerbflow.llm.tokens import resolve_tokenizer_path


class ReferenceTokenizer:
    """Computes expected tokenization results by calling the ``tokenizers`` library directly."""

    def __init__(self, name: str):
        self.path = resolve_tokenizer_path(name)
        self.tokenizer = Tokenizer.from_file(self.path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def ids(self, text: str | None) -> list[int]:
        return self.tokenizer.encode(text or "", add_special_tokens=False).ids

    def decoded(self, text: str | None) -> str:
        return self.tokenizer.decode(self.ids(text), skip_special_tokens=False)


@pytest.fixture(scope="session")
def word_bpe() -> ReferenceTokenizer:
    return ReferenceTokenizer("word_bpe_49k.json")


@pytest.fixture(scope="session", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def any_bpe(request) -> ReferenceTokenizer:
    return ReferenceTokenizer(request.param)
