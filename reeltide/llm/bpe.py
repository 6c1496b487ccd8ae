"""Byte-level BPE encoding and decoding with a given vocabulary.

Rather than encoding each text separately, a task concatenates the distinct pre-tokens of its
partition, one Arrow batch at a time, and indexes every position by the merge rank of the pair that
starts there. Merges are then applied in ascending rank order, each vectorized over all its
positions, and only the pairs adjacent to a merge are reindexed.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reeltide.llm.batches import iter_text_chunks, get_text_buffers
from reeltide.llm.documents import sanitize_text
from reeltide.llm.pieces import build_char_class_table, pretokenize
from reeltide.models.arrays import ragged_lists

_CHUNK_BYTES = 1 << 20
_TOMBSTONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary: the bytes of all `tokens` indexed by id, the ids of single bytes and `added`
    tokens, and the `merges` in rank order as (left, right, merged) ids."""

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    added: dict[str, int]
    merges: np.ndarray


def load_vocabulary(path: str) -> Vocabulary:
    """Load a plain byte-level BPE vocabulary from a JSON file in the `tokenizers` format."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _require_plain_byte_bpe(config)
    token_to_id = config["model"]["vocab"]
    char_to_byte = _build_char_to_byte_map()
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    tokens = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in token_to_id.items()
    }
    tokens |= {token_id: content.encode() for content, token_id in added_tokens.items()}
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    )
    merges = [
        (token_to_id[left], token_to_id[right], token_to_id[left + right])
        for left, right in pairs
    ]
    return Vocabulary(
        pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            pa.binary(),
        ),
        np.array(
            [token_to_id[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        ),
        added_tokens,
        np.array(merges, np.int32).reshape(-1, 3),
    )


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, decode: bool = False
) -> DataFrame:
    """Encode each row to `doc_id` and `token_ids`. Null or empty text yields an empty array.

    Added tokens found in the text map to their ids, but none are inserted. With `decode`, the ids
    are also decoded into a `decoded` column in the same pass, for round-trip checks. When identical
    pairs overlap, the leftmost is merged. Long texts are not truncated, null ids and duplicate rows
    are preserved, extra columns are ignored, and empty input returns no rows.
    """
    char_classes = build_char_class_table()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for token_ids in _encode(batch["text"], vocabulary, char_classes):
                columns = {
                    "doc_id": batch["doc_id"].slice(row_offset, len(token_ids)),
                    "token_ids": token_ids,
                }
                yield pa.record_batch(
                    columns | {"decoded": _decode(token_ids, vocabulary)}
                    if decode
                    else columns
                )
                row_offset += len(token_ids)

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, token_ids array<int>"
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    return texts.mapInArrow(
        encode_batches, f"{schema}, decoded string" if decode else schema
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each (doc_id, token_ids) row to `doc_id` and `text`.

    Null arrays are treated as empty, null and unknown token ids are skipped, and invalid UTF-8 is
    replaced.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = _decode(batch["token_ids"], vocabulary)
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": text})

    schema = f"doc_id {dict(encoded.dtypes)['doc_id']}, text string"
    return encoded.select("doc_id", "token_ids").mapInArrow(decode_batches, schema)


class _PairIndex:
    """Doubly linked list of symbols, with the positions of mergeable pairs indexed by rank.

    Deletion is lazy: a position stays indexed after its pair changes and is skipped when that rank
    is processed. The last symbol is a sentinel that both ends of every pre-token link to.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, merges: np.ndarray):
        self.symbols = np.append(symbols, np.int32(_TOMBSTONE))
        self._merges = merges
        positions = np.arange(len(self.symbols), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._before[offsets] = self._after[offsets - 1] = positions[-1]
        keys = self._key(merges[:, 0], merges[:, 1])
        self._ranks = np.argsort(keys, kind="stable").astype(np.int32)
        self._keys = np.append(keys[self._ranks], np.iinfo(np.int64).max)
        self._lists: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        for chunk in np.array_split(positions, len(positions) // _CHUNK_BYTES + 1):
            self._file(chunk)

    def merge_all(self) -> None:
        symbols = self.symbols
        prev_pos = self._before
        next_pos = self._after
        while self._active:
            rank = heapq.heappop(self._active)
            left, right, merged = self._merges[rank].tolist()
            positions = np.concatenate(self._lists.pop(rank))
            positions = positions[
                (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = self._without_overlaps(np.unique(positions))
            right_positions = next_pos[positions]
            symbols[positions], symbols[right_positions] = merged, _TOMBSTONE
            next_pos[positions] = next_pos[right_positions]
            prev_pos[next_pos[positions]] = positions
            self._file(np.concatenate([prev_pos[positions], positions]))

    def _file(self, positions: np.ndarray) -> None:
        keys = self._key(self.symbols[positions], self.symbols[self._after[positions]])
        key_indices = self._keys.searchsorted(keys)
        is_mergeable = self._keys[key_indices] == keys
        ranks = self._ranks[key_indices[is_mergeable]]
        order = ranks.argsort(kind="stable")
        positions = positions[is_mergeable][order]
        ranks = ranks[order]
        group_starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, span in zip(
            ranks[group_starts].tolist(), pairwise([*group_starts.tolist(), len(ranks)])
        ):
            if rank not in self._lists:
                heapq.heappush(self._active, rank)
            self._lists.setdefault(rank, []).append(positions[slice(*span)])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical symbols, starting with the leftmost."""
        indices = np.arange(len(positions))
        continues_run = np.append(False, self._after[positions[:-1]] == positions[1:])
        run_starts = np.maximum.accumulate(np.where(continues_run, 0, indices))
        return positions[(indices - run_starts) % 2 == 0]

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right


def _encode(
    texts: pa.Array, vocabulary: Vocabulary, char_classes: np.ndarray
) -> Iterator[pa.ListArray]:
    """Yield the token ids of the texts, one chunk at a time."""
    chunks = [
        pretokenize(text_chunk.to_pylist(), char_classes, vocabulary.added)
        for text_chunk in iter_text_chunks(texts, _CHUNK_BYTES)
    ]
    pretokens = pa.chunked_array([chunk.values for chunk in chunks]).dictionary_encode()
    pretokens = pretokens.combine_chunks()
    chunk_offsets = [chunk.offsets for chunk in chunks]
    del chunks
    token_ids = _encode_pieces(pretokens.dictionary, vocabulary)
    chunk_start = 0
    for offsets in chunk_offsets:
        chunk_tokens = token_ids.take(
            pretokens.indices.slice(chunk_start, offsets[-1].as_py())
        )
        yield pa.ListArray.from_arrays(
            chunk_tokens.offsets.take(offsets), chunk_tokens.values
        )
        chunk_start += len(chunk_tokens)


def _encode_pieces(pretokens: pa.StringArray, vocabulary: Vocabulary) -> pa.ListArray:
    data, offsets = get_text_buffers(pretokens)
    symbols = vocabulary.byte_ids[data]
    for content, token_id in vocabulary.added.items():
        if (position := pretokens.index(content).as_py()) >= 0:
            symbols[offsets[position] : offsets[position + 1]] = _TOMBSTONE
            symbols[offsets[position]] = token_id
    index = _PairIndex(symbols, offsets, vocabulary.merges)
    index.merge_all()
    live_positions = np.flatnonzero(index.symbols != _TOMBSTONE)
    return ragged_lists(
        index.symbols[live_positions], np.diff(live_positions.searchsorted(offsets))
    )


def _decode(token_ids: pa.ListArray, vocabulary: Vocabulary) -> pa.StringArray:
    flat_ids = np.asarray(token_ids.flatten().fill_null(_TOMBSTONE))
    valid_ids = pa.array(
        flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary.tokens))
    )
    lengths = np.asarray(token_ids.value_lengths().fill_null(0))
    text_bytes = pc.binary_join(
        ragged_lists(vocabulary.tokens.take(valid_ids).fill_null(b""), lengths), b""
    )
    return pa.array(
        [data.as_py().decode(errors="replace") for data in text_bytes], pa.string()
    )


def _build_char_to_byte_map() -> dict[str, int]:
    """Map the characters used in vocabulary files to bytes.

    Printable bytes other than space represent themselves; the rest use code points from 256 up.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + k): b for k, b in enumerate(remapped)
    }


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, model_options),
        *(
            token.get(name)
            for token in config["added_tokens"]
            for name in token_options
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
