"""Broadcast tokenizer files to executors and split texts into chunks at safe token boundaries."""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from importlib import metadata
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

LIBRARY_BY_SUFFIX = {".json": "tokenizers", ".model": "sentencepiece"}

# Chunk cache limits (entry count and chunk length): about 100 MB per Python worker.
MAX_CACHED_CHUNKS = 690_000
MAX_CACHED_CHUNK_CHARS = 48

# Character classes for the Unicode White_Space property, Latin letters, and ASCII punctuation.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_PUNCTUATION = re.escape(string.punctuation)

CHUNK_PATTERN = re.compile(
    f"[{_SPACE}]*+(?:[{_LATIN}]++(?=[ {_PUNCTUATION}])|[^{_SPACE}]+)|[{_SPACE}]+"
)


class ChunkCache(dict):
    """A bounded cache of ``compute`` results, keyed by chunk.

    When full, it evicts the newest quarter of its entries, since frequent chunks appear early.
    """

    def __init__(self, compute: Callable[[str], object]):
        self._compute = compute

    def over(self, text: str) -> Iterator:
        """Return an iterator over the results for each chunk of ``text``."""
        return map(self.__getitem__, CHUNK_PATTERN.findall(text))

    def __missing__(self, chunk: str) -> object:
        result = self._compute(chunk)
        if len(self) >= MAX_CACHED_CHUNKS:
            for _ in range(MAX_CACHED_CHUNKS // 4):
                self.popitem()
        if len(chunk) <= MAX_CACHED_CHUNK_CHARS:
            self[chunk] = result
        return result


@dataclass(frozen=True)
class TokenizerFile:
    """A broadcast tokenizer file. ``version`` changes with the file content or library version."""

    library: str
    version: str
    content: Broadcast = field(compare=False)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> TokenizerFile:
        """Read and broadcast a local ``.json`` or ``.model`` file.

        The file's size depends only on the vocabulary.
        """
        library = LIBRARY_BY_SUFFIX.get(Path(path).suffix)
        if library is None:
            raise ValueError(
                f"a tokenizer file ends in one of {sorted(LIBRARY_BY_SUFFIX)}: {path}"
            )
        content = Path(path).read_bytes()
        version_hash = hashlib.sha256(
            f"{library} {metadata.version(library)}\n".encode() + content
        )
        return cls(
            library, version_hash.hexdigest(), spark.sparkContext.broadcast(content)
        )


def supports_chunking(config: dict) -> bool:
    """Check whether a ``.json`` tokenizer encodes each chunk the same alone as in context.

    ``CHUNK_PATTERN`` ends a chunk where whitespace begins or punctuation follows Latin letters.
    The byte-level pre-tokenizer always splits there too, so chunking is safe unless another
    tokenizer step depends on context across those boundaries.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not config["model"].get("dropout")
        and all(_is_chunk_safe_token(token) for token in config.get("added_tokens", ()))
    )


def _is_chunk_safe_token(added_token: dict) -> bool:
    is_context_sensitive = any(
        added_token.get(option) for option in ("lstrip", "rstrip", "single_word")
    )
    content = added_token["content"]
    return not is_context_sensitive and not re.search(
        f"[{_SPACE}]|^[{_LATIN}]+[{_PUNCTUATION}]", content
    )
