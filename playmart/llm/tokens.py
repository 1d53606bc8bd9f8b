"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import json
import os
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from playmart.llm.ragged import Ragged
from playmart.llm.tasks import releasing, slice_by_bytes

SEQUENCE_TOKENS = 2048

_CHUNK_BATCH_SIZE = 2**15
_LATIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# UTF-8 lead bytes of all non-ASCII whitespace and of the Latin letters up to U+023F, followed by
# the continuation bytes of the multiplication and division signs, which fall in that letter range.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_LATIN_LEAD_BYTES = range(0xC3, 0xC9)
_TIMES_AND_DIVIDE = (0x97, 0xB7)
# A byte-level vocabulary maps unprintable bytes to code points starting at 256.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]


def resolve_tokenizer_path(
    filename: str = "byte_bpe_50k.json", directory: str | None = None
) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(directory, filename)


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents and return one row per piece of at most ``capacity`` tokens.

    Each ``text`` is encoded in full and terminated with ``eos_id``; a null or empty text yields
    only that token. Documents longer than ``capacity`` are split so that every piece except the
    first is full.

    The output columns are ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (token ids packed as little-endian uint32). Duplicate rows
    produce duplicate pieces, a null ``doc_id`` is passed through, and empty input gives empty
    output. Only ``doc_id`` and ``text`` are read.

    ``tokenizer_path`` is a ``tokenizers`` JSON file and only needs to be readable on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        for batch in batches:
            offset = 0
            for token_ids in encoder.encode(batch["text"]):
                yield _build_piece_batch(
                    batch["doc_id"].slice(offset, len(token_ids)),
                    token_ids,
                    capacity,
                    eos_id,
                )
                offset += len(token_ids)

    texts = docs.select("doc_id", "text")
    piece_schema = StructType.fromDDL(
        "piece int, start bigint, length bigint, ids binary"
    )
    return texts.mapInArrow(
        releasing(tokenize_batches), StructType([texts.schema["doc_id"], *piece_schema])
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: Ragged, capacity: int, eos_id: int
) -> pa.RecordBatch:
    ids_with_eos = np.insert(token_ids.values, token_ids.offsets[1:], eos_id)
    doc_lengths = token_ids.lengths + 1
    piece_indices = Ragged.ranges(0, (doc_lengths + capacity - 1) // capacity)
    first_lengths = ((doc_lengths - 1) % capacity + 1)[piece_indices.owners]
    lengths = np.where(piece_indices.values == 0, first_lengths, capacity)
    packed = Ragged.with_lengths(ids_with_eos.astype("<u4").view(np.uint8), 4 * lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(piece_indices.owners),
            "piece": piece_indices.values.astype(np.int32),
            "start": first_lengths + piece_indices.values * capacity - lengths,
            "length": lengths,
            "ids": _as_binary(packed),
        }
    )


def _as_binary(rows: Ragged) -> pa.BinaryArray:
    buffers = [
        None,
        pa.py_buffer(rows.offsets.astype(np.int32)),
        pa.py_buffer(rows.values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(rows), buffers)


class Encoder:
    """A tokenizer wrapper that encodes each distinct word only once per batch.

    Byte-level BPE pre-tokenizes text with a fixed regex, and tokens never cross those boundaries.
    Texts are split into chunks only where the regex is guaranteed to split, so the token ids match
    those from encoding the full text. Other tokenizer types fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark allocates a single core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._reserved = list("".join(token.content for token in added_tokens).encode())
        self._by_chunks = _is_byte_level(self._tokenizer)

    def encode(self, texts: pa.Array) -> Iterator[Ragged]:
        """Yield token ids for each slice of texts, adding no special tokens. Nulls give empty rows."""
        text_slices = list(slice_by_bytes(texts.fill_null("")))
        if not (self._by_chunks and text_slices):
            yield from (
                _to_ragged(map(self._encode_whole, text_slice.to_pylist()))
                for text_slice in text_slices
            )
            return
        chunks, offsets_by_slice = zip(*map(self._chunks, text_slices))
        dict_encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
        chunk_token_ids = _to_ragged(
            self._encode_distinct(dict_encoded.dictionary.cast(pa.string()))
        )
        indices_by_slice = np.split(
            dict_encoded.indices.to_numpy(), np.cumsum(list(map(len, chunks)))
        )
        for chunk_indices, chunk_offsets in zip(indices_by_slice, offsets_by_slice):
            token_ids = chunk_token_ids.take(chunk_indices)
            yield Ragged(token_ids.values, token_ids.offsets[chunk_offsets])

    def _chunks(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Split texts into chunks and return them with the index of each text's first chunk.

        Boundaries fall before the last space in a run, after a single newline, and between a Latin
        letter and a non-letter ASCII character.
        """
        utf8 = Ragged.of_utf8(texts)
        byte_values = np.arange(256)
        is_unreserved = ~np.isin(byte_values, self._reserved)
        is_letter = (ord("a") <= byte_values | 0x20) & (byte_values | 0x20 <= ord("z"))
        is_visible = (
            (byte_values > 0x20)
            & ~np.isin(byte_values, _WHITESPACE_LEAD_BYTES)
            & is_unreserved
        )
        prev2_byte, prev_byte, curr_byte, next_byte = (
            np.pad(utf8.values, (2, 2))[shift : shift + len(utf8.values) + 1]
            for shift in range(4)
        )
        is_boundary = (curr_byte == 0x20) & is_visible.take(next_byte)
        line_starts = np.flatnonzero(prev_byte == ord("\n"))
        is_boundary[line_starts] |= (is_visible & (byte_values < 0x80))[
            prev2_byte[line_starts]
        ] & is_visible[curr_byte[line_starts]]
        non_letters = np.flatnonzero(
            ((byte_values < 0x80) & ~is_letter & is_unreserved).take(curr_byte)
            & ~is_boundary
        )
        follows_latin = np.isin(prev2_byte[non_letters], _LATIN_LEAD_BYTES) & ~np.isin(
            prev_byte[non_letters], _TIMES_AND_DIVIDE
        )
        is_boundary[non_letters] = is_letter[prev_byte[non_letters]] | follows_latin
        is_boundary[utf8.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return _as_binary(Ragged(utf8.values, boundaries)), boundaries.searchsorted(
            utf8.offsets
        )

    def _encode_distinct(self, chunks: pa.StringArray) -> Iterator[list[int]]:
        """Yield each chunk's token ids. Latin words skip pre-tokenization and go directly to BPE."""
        byte_to_unicode = np.arange(256, dtype="<u2")
        bpe_tokenize = self._tokenizer.model.tokenize
        byte_to_unicode[_UNPRINTABLE] = 256 + np.arange(len(_UNPRINTABLE))
        for batch_start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            batch = chunks.slice(batch_start, _CHUNK_BATCH_SIZE)
            utf8 = Ragged.of_utf8(batch)
            latin_word_mask = np.array(pc.match_substring_regex(batch, _LATIN_WORD))
            mapped_text = (
                byte_to_unicode.take(utf8.values).tobytes().decode("utf-16-le")
            )
            for (start, end), is_latin_word in zip(
                pairwise(utf8.offsets.tolist()), latin_word_mask.tolist()
            ):
                if is_latin_word:
                    yield [token.id for token in bpe_tokenize(mapped_text[start:end])]
                else:
                    yield self._encode_whole(utf8.values[start:end].tobytes().decode())

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _to_ragged(encoded: Iterable[list[int]]) -> Ragged:
    token_ids, offsets = [], [0]
    for row in encoded:
        token_ids += row
        offsets.append(len(token_ids))
    return Ragged(np.array(token_ids, np.uint32), np.array(offsets))


def _is_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer applies the standard byte-level regex to unmodified text."""
    config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and config.get("type") == "ByteLevel"
        and config["use_regex"]
        and not config["add_prefix_space"]
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )
