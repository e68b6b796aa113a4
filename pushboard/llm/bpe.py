"""Byte-pair encoding and decoding of text columns.

A byte pair that occurs inside no vocabulary token can never be merged, so a
text may be cut there: the fragments are encoded independently and their ids
put together again. Texts repeat their fragments (words, mostly), so every
slice of rows encodes each different fragment once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pushboard.llm.arrow_text import by_slices, slices, text_bytes
from pushboard.session import ship_package

#: Text encoded and decoded at once in a stream of batches.
STREAM_BYTES = 4 << 20


def _byte_symbols() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte, to the byte."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def _kinds() -> np.ndarray:
    """For each byte: 1 letter, 2 digit, 3 white space, 4 other ASCII sign; 0 where no cut may lie."""
    kinds = np.zeros(256, np.uint8)
    for byte in range(128):
        sign = chr(byte)
        kinds[byte] = 1 if sign.isalpha() else 2 if sign.isdigit() else 3 if sign in " \t\n\r\v\f" else 4 if sign.isprintable() else 0
    return kinds


def forced_cuts(vocabulary: list[str], special: list[str], suffix: str) -> np.ndarray:
    """A 256 x 256 table: whether a text may be cut between two bytes.

    That holds for pairs inside no token. As the split into words comes before
    the merges, the two bytes must also be of different kinds (letter, digit,
    space, sign), where words always end; white space stays with what follows.
    Beside a non-ASCII character only the place before white space is a cut,
    because normalisation may join such a character with other neighbours.
    """
    symbols, seen = _byte_symbols(), np.zeros((256, 256), bool)
    tokens = [bytes(symbols[c] for c in token.removesuffix(suffix) if c in symbols) for token in vocabulary]
    for token in [*tokens, *(text.encode() for text in special)]:
        seen[list(token[:-1]), list(token[1:])] = True
    for upper in range(ord("A"), ord("Z") + 1):  # a normaliser may lower-case the text first
        seen[upper] |= seen[upper + 32]
        seen[:, upper] |= seen[:, upper + 32]
    kinds = _kinds()
    apart = (kinds[:, None] != kinds[None, :]) & (kinds[:, None] > 0) & (kinds[None, :] > 0) & (kinds[:, None] != 3)
    apart[128:, kinds == 3] = True
    return apart & ~seen


class FragmentCodec:
    """Encodes Arrow columns of text as the ``tokenizers`` file at ``path`` does, without adding special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        model = json.loads(self.tokenizer.to_str())["model"]
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.cuts = forced_cuts(list(model["vocab"]), special, model.get("end_of_word_suffix") or "").ravel()
        words = self.tokenizer.pre_tokenizer.pre_tokenize_str(self._normal(" A"))
        self.lower, self.lead = self._normal("A") == "a", words[-1][0][:-1]

    def fragments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All fragments in order, and the n + 1 offsets of the texts in them."""
        raw, bounds = text_bytes(texts)
        ends = np.zeros(len(raw) + 1, bool)
        if len(raw) > 1:
            pairs = raw[:-1].astype(np.uint16)
            pairs <<= 8
            pairs |= raw[1:]
            ends[1:-1] = self.cuts[pairs]
        ends[bounds] = True
        offsets = np.flatnonzero(ends)
        parts = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(raw)])
        return parts, np.searchsorted(offsets, bounds)

    def _normal(self, text: str) -> str:
        return self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text

    def encode_fragments(self, parts: pa.Array) -> pa.Array:
        """The token ids of different fragments.

        Most are a single ASCII word, which the library's model takes as it is
        (lower-cased, and with its mark for a leading space, where the file has
        these); all others go through its normaliser and splitter.
        """
        single = pc.match_substring_regex(parts, "^ ?[A-Za-z]+$")
        words = pc.replace_substring(parts.filter(single), " ", self.lead)
        words = (pc.ascii_lower(words) if self.lower else words).dictionary_encode()
        merge = self.tokenizer.model.tokenize
        found = [[token.id for token in merge(word)] for word in words.dictionary.to_pylist()]
        others = self.tokenizer.encode_batch_fast(parts.filter(pc.invert(single)).to_pylist(), add_special_tokens=False)
        ids = pa.array([*found, *(encoding.ids for encoding in others)], pa.large_list(pa.int32()))
        place, single = np.empty(len(parts), np.int64), single.to_numpy(zero_copy_only=False)
        place[single] = words.indices.to_numpy()
        place[~single] = np.arange(len(found), len(ids))
        return ids.take(pa.array(place))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The token ids of every text; a null text has none."""
        return by_slices(self._encode, texts, pa.large_list(pa.int32()))

    def _encode(self, texts: pa.Array) -> pa.Array:
        parts, bounds = self.fragments(texts)
        coded = parts.dictionary_encode()
        ids = self.encode_fragments(coded.dictionary).take(coded.indices)
        return pa.LargeListArray.from_arrays(pa.array(ids.offsets.to_numpy()[bounds]), ids.values)

    @property
    def plain_join(self) -> bool:
        return self.tokenizer.decoder is None

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of every list of ids, special tokens included; a null list gives an empty text."""
        ids = ids.fill_null([]) if ids.null_count else ids
        if not self.plain_join:
            return pa.array(self.tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        names = pa.array([self.tokenizer.id_to_token(i) for i in range(size)], pa.string())
        parts = [pc.binary_join(pa.ListArray.from_arrays(_offsets(part), names.take(part.flatten())), " ") for part in _pieces(ids)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def _offsets(lists: pa.Array) -> pa.Array:
    offsets = lists.offsets.to_numpy()
    return pa.array((offsets - offsets[0]).astype(np.int32))


def _pieces(lists: pa.Array, rows: int = 1000) -> list[pa.Array]:
    return [lists.slice(start, rows) for start in range(0, len(lists), rows)]


@lru_cache(maxsize=4)
def codec(path: str) -> FragmentCodec:
    """One codec for each file and Python worker."""
    return FragmentCodec(path)


def encode(text: Column | str, tokenizer_file: str) -> Column:
    """The ``array<int>`` of token ids of a text column, equal to those of the ``tokenizers`` library.

    Whole texts are encoded, however long. A null or empty text gives an empty array.
    ``tokenizer_file`` must be readable by that path on every machine.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return codec(tokenizer_file).encode(texts).cast(pa.list_(pa.int32()))

    # Spark would otherwise encode again for every use of the column.
    return ids.asNondeterministic()(text)


def decode(ids: Column | str, tokenizer_file: str) -> Column:
    """The text of an ``array<int>`` column of token ids, special tokens included. Null gives an empty text."""

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        return codec(tokenizer_file).decode(lists)

    return texts(ids)


def encode_and_decode(frame: DataFrame, text: str, tokenizer_file: str) -> DataFrame:
    """``frame`` with ``ids``, the token ids of ``text``, and with ``text`` as it is decoded from them.

    One pass over each partition in small batches, so texts, ids and decoded
    texts are never held for more than a few megabytes of documents at once.
    """
    ship_package(frame.sparkSession)
    others = [field for field in frame.schema.fields if field.name not in (text, "ids")]
    schema = T.StructType([*others, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField(text, T.StringType())])

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in slices(batch.column(text), STREAM_BYTES):
                ids = codec(tokenizer_file).encode(part)
                rest = batch.slice(start, len(part))
                start += len(part)
                columns = [rest.column(field.name) for field in others]
                yield pa.RecordBatch.from_arrays([*columns, ids.cast(pa.list_(pa.int32())), codec(tokenizer_file).decode(ids)], schema.names)

    return frame.select(*(field.name for field in others), text).mapInArrow(coded, schema)


def encode_packed(text: Column | str, tokenizer_file: str) -> Column:
    """The token ids of a text column as ``binary``: little-endian unsigned 32-bit ids, as token files store them.

    A null or empty text gives an empty value. A batch is encoded in small slices, so a task holds
    the fragments of a few megabytes of text only.
    """

    def packed(texts: pa.Array) -> pa.Array:
        ids = codec(tokenizer_file).encode(texts)
        flat = np.ascontiguousarray(ids.flatten().to_numpy(), "<u4")
        ends = ids.offsets.to_numpy().astype(np.int64)
        values = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer((ends - ends[0]) * 4), pa.py_buffer(flat)])
        return values.cast(pa.binary())

    @F.arrow_udf("binary")
    def packed_by_slices(texts: pa.Array) -> pa.Array:
        return by_slices(packed, texts, pa.binary(), STREAM_BYTES)

    return packed_by_slices.asNondeterministic()(text)
