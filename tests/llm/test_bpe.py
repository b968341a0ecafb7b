"""Test prefix-based BPE encoding and decoding against the ``tokenizers`` library."""

import hashlib
import random
import struct
import sys

import pytest
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from dimweave.llm import bpe, jobs
from dimweave.llm.tokenizer_files import CHUNK_PATTERN
from dimweave.sources.catalog import create_local_df
from tests.comparing import assert_same_rows
from tests.llm import corpus

EDGE_CASE_TEXTS = [
    "I'll say it's 12345 they're!  Two  spaces \n\n and\ttabs \t ",
    "a<|endoftext|>b <|endoftext|>  <|endoftext|><|endoftext|> <|endoftext",
    "!\x1c! \x85x   y \u3000",
    "=" * 777 + "-" * 333 + "0" * 555,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(corpus.get_tokenizer_path())


def test_edge_cases_match_reference_ids_and_round_trip(spark, library):
    rng = random.Random(0)
    alphabet = "aeiost THE'\n\t 09.!éß漢🙂\u0301\u200d"
    random_texts = ["".join(rng.choices(alphabet, k=60)) for _ in range(300)]
    rows = corpus.build_edge_case_rows([*EDGE_CASE_TEXTS, *random_texts])
    docs_df = corpus.with_clashing_columns(
        corpus.create_documents_df_with_ids(spark, rows), "token_ids", "decoded"
    )
    ids_by_text = {
        text: library.encode(text or "", add_special_tokens=False).ids
        for _, text in rows
    }
    expected = [(doc_id, ids_by_text[text], text or "") for doc_id, text in rows]
    path = corpus.get_tokenizer_path()
    for result_df in (
        bpe.round_trip(docs_df, path),
        bpe.decode(bpe.encode(docs_df, path), path),
    ):
        assert_same_rows(result_df.select("doc_id", "token_ids", "decoded"), expected)
        assert corpus.has_clashing_columns_intact(result_df)


@pytest.mark.parametrize("seed", range(40))
def test_prefix_encoder_matches_reference_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"][: 2 + seed % 2]
    merges = []
    for _ in range(30):
        left = rng.choice(tokens)
        right = rng.choice(tokens)
        if left + right not in tokens and len(left + right) < 8:
            merges.append((left, right))
            tokens.append(left + right)
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(rng.sample(tokens, len(tokens)))
    }
    encoder = bpe.PrefixEncoder(vocabulary, merges)
    reference_model = BPE(vocabulary, merges)
    for _ in range(100):
        pretoken = "".join(rng.choices(tokens, k=rng.randrange(8)))
        assert encoder.encode(pretoken) == [
            token.id for token in reference_model.tokenize(pretoken)
        ]


def test_pretokens_never_cross_chunk_boundaries():
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    whitespace = [
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    ]
    for character in [
        *map(chr, range(0x300)),
        *whitespace,
        "\u180e",
        "\u200b",
        "\ufeff",
    ]:
        text = "a_b!_ _!_ c  _1__ it_s _'s".replace("_", character)
        chunks = map(pre_tokenizer.pre_tokenize_str, CHUNK_PATTERN.findall(text))
        expected = [pretoken for pretoken, _ in pre_tokenizer.pre_tokenize_str(text)]
        assert [pretoken for chunk in chunks for pretoken, _ in chunk] == expected


def test_decode_matches_reference_for_random_ids(spark, library):
    rng = random.Random(1)
    id_lists = [
        [rng.randrange(limit) for _ in range(12)] for limit in [256, 50_300] * 100
    ]
    ids_df = create_local_df(
        spark, [(ids,) for ids in [*id_lists, None, [None]]], "token_ids array<int>"
    )
    expected = [
        (ids, library.decode(ids, skip_special_tokens=False)) for ids in id_lists
    ]
    decoded_df = bpe.decode(ids_df, corpus.get_tokenizer_path())
    assert_same_rows(decoded_df, [*expected, (None, ""), ([None], "")])


def test_round_trip_handles_invalid_utf8_and_empty_input(spark):
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    decoded_df = bpe.round_trip(invalid_df, corpus.get_tokenizer_path()).select(
        "decoded"
    )
    assert decoded_df.collect() == [("a\ufffdb",)]
    assert (
        bpe.round_trip(
            corpus.create_documents_df(spark, []), corpus.get_tokenizer_path()
        ).collect()
        == []
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_rejects_non_byte_level_tokenizers(spark, name):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            corpus.create_documents_df(spark, []), corpus.get_tokenizer_path(name)
        )


def test_job_computes_digests_for_every_document(spark, tables, library):
    def build_expected_row(doc):
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        payloads = (struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode())
        return (
            doc["doc_id"],
            len(ids),
            *[hashlib.sha256(payload).hexdigest() for payload in payloads],
        )

    expected = list(map(build_expected_row, corpus.read_input_rows(tables)))
    assert_same_rows(jobs.token_round_trip(spark, tables), expected)
