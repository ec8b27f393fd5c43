"""Tokenize documents and split the token ids into chunks that fit the sequence length."""

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import batched, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidewatt.llm.batches import unflatten_bytes, flatten_bytes, split_batches_by_bytes

# Token ids are stored as little-endian uint32.
ID_TYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 340_000
_LONGEST_REMEMBERED = 40
_WORD_BATCH_SIZE = 128
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_chunks(
    documents: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split into chunks of ``max_length`` (the last may be shorter).

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` packed as :data:`ID_TYPE` bytes.
    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver. The tokenizer adds no special tokens and does not
    truncate. Null or empty text produces only ``eos_id``. Every row is treated as a document, even with a null or
    duplicate id. Other columns are ignored.
    """
    if max_length < 1:
        raise ValueError("a sequence must hold at least one token")
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse their copy of a broadcast value across tasks, so cache the encoder there.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = WordEncoder(broadcast.value["definition"])
        for batch in split_batches_by_bytes(batches):
            ids, offsets = broadcast.value["encoder"].encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            n_chunks = -(-doc_lengths // max_length)
            row_idx = np.repeat(np.arange(len(batch)), n_chunks)
            starts = (
                np.arange(len(row_idx)) - (np.cumsum(n_chunks) - n_chunks)[row_idx]
            ) * max_length
            lengths = np.minimum(doc_lengths[row_idx] - starts, max_length)
            ids_with_eos = np.insert(ids, offsets[1:], eos_id).view(np.uint8)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_lengths[row_idx],
                    "ids": unflatten_bytes(
                        ids_with_eos,
                        np.append(0, np.cumsum(lengths)) * ID_TYPE.itemsize,
                    ).cast(pa.binary()),
                }
            )

    texts = documents.select(
        col("doc_id").cast("bigint"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


class WordEncoder:
    """A tokenizer wrapper that encodes each distinct word once and keeps the results in a bounded cache.

    A plain byte-level tokenizer never merges a space-prefixed word with the preceding text, or a letter with the
    punctuation after it, so splitting at those boundaries preserves the token ids. Other tokenizers get unsplit texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remembered: dict[bytes, bytes] = {}
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        model = config["model"]
        vocabulary = self.tokenizer.get_vocab()
        self.cuts_words = (
            config["normalizer"] is None
            and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
            == ("ByteLevel", False)
            and pre_tokenizer.get("use_regex", True)
            and not (
                model.get("continuing_subword_prefix")
                or model.get("end_of_word_suffix")
            )
            and vocabulary.keys() >= set(ByteLevel.alphabet())
            and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
            and not any(
                re.search("[^!-~]|[.,]", token["content"]) for token in added_tokens
            )
        )
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.opens_word = np.arange(256) > ord(" ")
        self.opens_word[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token["content"].encode()[0] for token in added_tokens),
            ]
        ] = False
        self.openings = {
            b" %c" % byte for byte in np.flatnonzero(self.opens_word) if self.cuts_words
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.cuts_words:
            prev_bytes, next_bytes = data[:-1], data[1:]
            is_boundary[: len(next_bytes)] = (
                prev_bytes == ord(" ")
            ) & self.opens_word.take(next_bytes)
            is_letter = (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
            is_boundary[1 : len(data)] |= is_letter & (
                (next_bytes == ord(".")) | (next_bytes == ord(","))
            )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        dict_encoded = unflatten_bytes(data, word_offsets).dictionary_encode()
        ids_per_word = self._encode_words(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = flatten_bytes(
            pa.array(ids_per_word, pa.large_binary()).take(dict_encoded.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(word_offsets, offsets)] // ID_TYPE.itemsize,
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        ids_per_word = list(map(self.remembered.get, words))
        cache_misses = [i for i, ids in enumerate(ids_per_word) if ids is None]
        cache_misses.sort(key=lambda i: self._can_follow(words[i]))
        for indices in batched(cache_misses, _WORD_BATCH_SIZE):
            new_words = [words[i] for i in indices]
            new_ids = (
                self._encode_joined(new_words)
                if self._can_follow(new_words[0])
                else self._encode_each(new_words)
            )
            for i, ids in zip(indices, new_ids, strict=True):
                ids_per_word[i] = ids
            cacheable = (
                entry
                for entry in zip(new_words, new_ids, strict=True)
                if len(entry[0]) <= _LONGEST_REMEMBERED
            )
            self.remembered.update(
                islice(cacheable, _REMEMBERED_WORDS - len(self.remembered))
            )
        return ids_per_word

    def _can_follow(self, word: bytes) -> bool:
        """Return whether a word can be appended to any other word without changing its token ids."""
        return word[:2] in self.openings

    def _encode_joined(self, words: list[bytes]) -> list[bytes]:
        """Encode the concatenated words and split the ids by byte offset, at half the cost of encoding each word."""
        ids = self._ids(b"".join(words))
        token_ends = self.token_bytes[ids].cumsum()
        word_ends = np.cumsum(list(map(len, words)))
        if token_ends[-1] != word_ends[-1]:
            # Replacing invalid UTF-8 shifted the byte offsets, so fall back to encoding each word.
            return self._encode_each(words)
        data = ids.tobytes()
        offsets = (
            np.searchsorted(token_ends, word_ends, side="right") * ID_TYPE.itemsize
        )
        return [data[start:end] for start, end in pairwise([0, *offsets.tolist()])]

    def _encode_each(self, words: list[bytes]) -> list[bytes]:
        return [self._ids(word).tobytes() for word in words]

    def _ids(self, text: bytes) -> np.ndarray:
        [encoding] = self.tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)
