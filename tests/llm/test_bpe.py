import hashlib
import os
import random
import sys

import pytest
from tokenizers import Tokenizer

from reeltide.llm.bpe import decode_documents, encode_documents, load_vocabulary
from reeltide.llm.queries import (
    TOKENIZER_FILE,
    bpe_round_trip,
    load_default_vocabulary,
    read,
)
from tests.builders import make_df, collect_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

FRAGMENTS = [
    *"aaalstdmS''' \n\t\r\x1c\x85\xa0.!0²é电\N{POPCORN}\N{IDEOGRAPHIC SPACE}\N{ZERO WIDTH JOINER}",
    *["re", "ve", "ll", "  ", "the", "<|endoftext|>", "<|endof", "text|>"],
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


def test_encoding_matches_reference_tokenizer_and_round_trips(
    spark, library, vocabulary
):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(8000)]
    code_points = [
        code for code in range(0, sys.maxunicode, 7) if not 0xD800 <= code < 0xE000
    ]
    texts += [
        "".join(f"{chr(code)}'s" for code in code_points),
        generate_text(200_000, 1),
    ]
    texts += [char * length for char in "a0 .-\n" for length in (2, 3, 5, 64, 20_001)]
    texts += [text for _, text in EDGE_CASE_TEXTS]
    encoded_df = encode_documents(
        make_documents_df(spark, enumerate(texts)), vocabulary, decode=True
    )
    texts = [text or "" for text in texts]
    expected = library.encode_batch(texts, add_special_tokens=False)
    for (_, ids, decoded), text, reference in zip(
        collect_sorted_rows(encoded_df), texts, expected, strict=True
    ):
        assert (ids, decoded) == (reference.ids, text)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, library, vocabulary):
    rng = random.Random(1)
    sequences = [
        rng.choices([*range(300), 50_256, 50_257, 99_999], k=k % 9) for k in range(500)
    ]
    rows = [*enumerate(sequences), (500, None), (501, [None, 64, -5])]
    decoded_df = decode_documents(
        make_df(spark, "doc_id long, token_ids array<int>", rows), vocabulary
    )
    expected = [*library.decode_batch(sequences, skip_special_tokens=False), "", "a"]
    assert collect_sorted_rows(decoded_df) == list(enumerate(expected))


def test_round_trip_digests_match_reference_tokenizer(spark, library, medium_dir):
    expected = []
    for doc_id, text in sorted(
        collect_rows(read(spark, medium_dir, "documents"), "doc_id", "text")
    ):
        ids = library.encode(text, add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs)
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(bpe_round_trip(spark, medium_dir)) == expected


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
