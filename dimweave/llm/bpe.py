"""Linear-time byte-pair encoding (BPE) using dynamic programming over prefixes.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*:
encoding the pair's concatenated text gives the same two tokens. Dropping the last token of an
encoding therefore leaves the encoding of a prefix, and each prefix has exactly one last token. A
suffix automaton over the vocabulary finds the candidate tokens ending at each position, the
compatibility check selects one, and backtracking recovers the token IDs. See Berglund and van der
Merwe, "Formalizing BPE Tokenization" (2023).

All transformations here map rows one to one, without a shuffle. Null text is treated as empty and
has no tokens, text is never truncated, and empty input gives empty output. All input columns are
preserved, except that an output column overwrites an input column of the same name.
"""

from __future__ import annotations

import json
import math
import re
import struct
from collections.abc import Iterable
from functools import lru_cache
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from dimweave.llm.automaton import SuffixAutomaton
from dimweave.llm.expressions import sanitize_text
from dimweave.llm.frames import pack, unpack
from dimweave.llm.tokenizer_files import ChunkCache, TokenizerFile, supports_chunking
from dimweave.llm.workers import map_rows, per_worker

PAIR_CACHE_SIZE = 1 << 17

# Vocabularies map printable bytes to their Latin-1 characters and other bytes to U+0100 onward.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(0x100)) - set(_PRINTABLE))
_TO_LATIN_1 = dict(enumerate(_UNPRINTABLE, start=0x100))

_BYTE_RANK = -1


def encode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, matching the tokenizers library's output.

    No special tokens are added, but any that appear literally in the text are encoded as such.
    """
    tokenizer_file = _read_supported_tokenizer(df, tokenizer_path)

    def encode_text(text: str) -> np.ndarray:
        return np.frombuffer(_load_codec(tokenizer_file).encode(text), "<i4")

    return df.withColumn(
        "token_ids", map_rows(encode_text, "array<int>", sanitize_text())
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, including special tokens.

    A null array is treated as empty, null and unknown IDs are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    tokenizer_file = _read_supported_tokenizer(df, tokenizer_path)
    text = map_rows(
        lambda ids: _load_codec(tokenizer_file).decode(ids or ()),
        "string",
        col("token_ids"),
    )
    return df.withColumn("decoded", text)


def round_trip(df: DataFrame, tokenizer_path: str, packed: bool = False) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in one pass, and add an ``n_tokens`` column.

    If ``packed``, ``token_ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    tokenizer_file = _read_supported_tokenizer(df, tokenizer_path)

    def encode_and_decode(text: str) -> tuple[bytes | np.ndarray, int, str]:
        codec = _load_codec(tokenizer_file)
        encoded = codec.encode(text)
        ids = np.frombuffer(encoded, "<i4")
        return encoded if packed else ids, len(ids), codec.decode(ids.tolist())

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint, decoded string"
    result_df = pack(
        df, map_rows(encode_and_decode, schema, sanitize_text()).alias("coded")
    )
    output_columns = ("token_ids", "n_tokens", "decoded")
    return unpack(result_df, **{name: col("coded")[name] for name in output_columns})


class PrefixEncoder:
    """BPE encoder for a single pre-tokenized piece of text in the vocabulary's alphabet."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]]):
        reachable = {
            text: token_id for text, token_id in vocabulary.items() if len(text) == 1
        }
        self._ranks = dict.fromkeys(reachable.values(), _BYTE_RANK)
        self._halves: dict[int, tuple[int, int]] = {}
        self._merge_ranks: dict[tuple[int, int], int] = {}
        known_tokens = set(reachable)
        for rank, (left, right) in enumerate(merges):
            if left not in known_tokens or right not in known_tokens:
                raise ValueError(
                    f"merge {rank} needs a token that no earlier merge makes"
                )
            known_tokens.add(left + right)
            pair, token_id = (vocabulary[left], vocabulary[right]), vocabulary[
                left + right
            ]
            # A merge is unreachable if an earlier merge always breaks up or joins its operands.
            if left in reachable and right in reachable and self._stay_apart(*pair):
                reachable[left + right] = token_id
                self._ranks[token_id] = self._merge_ranks[pair] = rank
                self._halves[token_id] = pair
        self._tokens = list(reachable.values())
        self._lengths = {token_id: len(text) for text, token_id in reachable.items()}
        self._automaton = SuffixAutomaton(reachable)
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, piece: str) -> list[int]:
        """Return the token IDs that applying the merges in rank order would produce."""
        tokens = self._tokens
        is_compatible = self._compatible
        get_candidates = self._automaton.endings
        last_tokens: list[int] = []
        for state, match_length in self._automaton.matching_statistics(piece):
            for length, index in get_candidates(state):
                if length <= match_length and (
                    length > len(last_tokens)
                    or is_compatible(last_tokens[-length], tokens[index])
                ):
                    last_tokens.append(tokens[index])
                    break
        ids, end = [], len(piece)
        while end:
            ids.append(last_tokens[end - 1])
            end -= self._lengths[ids[-1]]
        return ids[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary while the two tokens are being built.

        Undoes their merges in reverse order, checking the pair at the boundary at each step.
        """
        rank_limit = math.inf
        while self._merge_ranks.get((left, right), math.inf) >= rank_limit:
            left_rank = self._ranks[left]
            right_rank = self._ranks[right]
            if left_rank > right_rank:
                rank_limit = left_rank
                left = self._halves[left][1]
            elif right_rank > _BYTE_RANK:
                # Equal-rank merges apply left to right, so the boundary merge takes precedence.
                rank_limit = right_rank + 1
                right = self._halves[right][0]
            else:
                return True
        return False


class _Codec:
    """Converts between text and packed token IDs. Uses ``tokenizers`` only for pre-tokenization."""

    def __init__(self, config: dict):
        vocabulary = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._encoder = PrefixEncoder(vocabulary, pairs)
        self._splitter = ByteLevel(add_prefix_space=False)
        self._added = {
            token["content"]: token["id"] for token in config.get("added_tokens", ())
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._bytes = {
            token_id: text.translate(_TO_LATIN_1).encode("latin-1")
            for text, token_id in vocabulary.items()
            if text not in self._added
        } | {token_id: text.encode() for text, token_id in self._added.items()}
        self._encodings = ChunkCache(self._encode_chunk)

    def encode(self, text: str) -> bytes:
        return b"".join(self._encodings.over(text))

    def decode(self, ids: Iterable[int | None]) -> str:
        return b"".join(map(self._bytes.get, ids, repeat(b""))).decode(errors="replace")

    def _encode_chunk(self, chunk: str) -> bytes:
        ids = []
        for segment in self._added_pattern.split(chunk):
            if segment in self._added:
                ids.append(self._added[segment])
            else:
                for piece, _ in self._splitter.pre_tokenize_str(segment):
                    ids += self._encoder.encode(piece)
        return struct.pack(f"<{len(ids)}I", *ids)


@per_worker
def _load_codec(file: TokenizerFile) -> _Codec:
    return _Codec(json.loads(file.content.value))


def _read_supported_tokenizer(df: DataFrame, path: str) -> TokenizerFile:
    tokenizer_file = TokenizerFile.read(df.sparkSession, path)
    if tokenizer_file.library != "tokenizers" or not _is_plain_byte_bpe(
        json.loads(tokenizer_file.content.value)
    ):
        raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
    return tokenizer_file


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    unsupported_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        supports_chunking(config)
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and all(character in model["vocab"] for character in ByteLevel.alphabet())
    )
