"""Token ids of whole texts with a byte-level vocabulary, which gives back any text."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tidegate.llm.arrays import slices
from tidegate.llm.bpe import _byte_letters

#: Contractions, then words, numbers and signs with the blank before them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder runs out of stack on longer white space.
LONG_SPACE = 50_000
_LONG_SPACE = re.compile(rf"\s{{{LONG_SPACE}}}")


class ByteTokenizer:
    """A byte-level vocabulary file's encoder. Special tokens in a text are plain text."""

    def __init__(self, vocabulary: str):
        value = {letter: byte for byte, letter in enumerate(_byte_letters())}
        spec = json.loads(vocabulary)
        special = {token["content"] for token in spec["added_tokens"]}
        ranks = {
            bytes([value[c] for c in token]): i
            for token, i in spec["model"]["vocab"].items() if token not in special
        }
        self.vocabulary = vocabulary
        self.fast = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def spelled(self) -> list[bytes]:
        """The bytes of each token, by id."""
        return [self.fast.decode_single_token_bytes(i) for i in range(self.fast.n_vocab)]

    @cached_property
    def patient(self) -> Tokenizer:
        """The same tokenizer in a slower form, for any text."""
        tool = Tokenizer.from_str(self.vocabulary)
        tool.encode_special_tokens = True
        return tool

    def encode(self, text: str) -> list[int]:
        if len(text) > LONG_SPACE and _LONG_SPACE.search(text):
            return self.patient.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: str) -> ByteTokenizer:
    return ByteTokenizer(vocabulary)


def with_tokens(df: DataFrame, text: str, vocabulary: str) -> DataFrame:
    """``df`` with its column ``text`` replaced by ``tokens``, a list of ids.

    ``vocabulary`` is the content of a byte-level vocabulary file. Null and empty texts have no
    tokens.
    """
    others = [c for c in df.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = _tokenizer(vocabulary)
        for part in slices(batches, text):
            texts = part.column(part.schema.get_field_index(text)).to_pylist()
            ids = [np.array(tool.encode(t) if t else [], np.int32) for t in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            yield pa.record_batch([*[part.column(c) for c in others], tokens], names=[*others, "tokens"])

    kinds = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in others)
    return df.mapInArrow(run, f"{kinds + ', ' if kinds else ''}tokens array<int>")
