"""Tokenize Arrow string arrays with a pretrained tokenizer.

Texts are pre-split where the tokenizer would split them anyway: before a space or newline that
precedes a word. This bounds memory use on long texts and lets each distinct word be encoded only
once per batch.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from shelfroute.llm.arrays import (
    texts_to_bytes,
    bytes_to_texts,
    bounded_slices,
    sizes_to_offsets,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENIZER_BYTES = 64 << 20
BATCH_BYTES = 8 << 20

_MAX_BYTES_PER_CALL = 256 << 10
_WORDS_PER_RUN = 256

# ASCII letters and digits, plus the lead bytes of UTF-8 ranges that contain no whitespace.
_IS_WORD_START = np.zeros(256, bool)
_IS_WORD_START[list((string.ascii_letters + string.digits).encode())] = True
_IS_WORD_START[0xC3:0xE1] = _IS_WORD_START[0xE4:] = True
# Last bytes of a space and of U+2581, SentencePiece's space marker. A run of these can be one token.
_SPACE_END_BYTES = (0x20, 0x81)
# A set of separators is used only if splitting on it leaves this text's token ids unchanged.
_PROBE_TEXT = (
    "It's 12 345, in the  end.\nOf the\n\nthings:\n\n\n  été\t x \n漢字 的 a\r\nb ) c"
)

# Pre-tokenization regex that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Latin, Greek, Cyrillic and general punctuation, which all recent Unicode versions classify alike.
_SAFE_TEXT_PATTERN = re.compile("[\x00-\u04ff\u2000-\u205f]{0,65536}")


def get_default_tokenizer_path() -> Path:
    """Return the path of the default tokenizer file under ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the path of a tokenizer, or set TOKENIZER_DIR")
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def broadcast_encoder(
    spark: SparkSession, path: str | os.PathLike | None, *, by_ranks: bool = False
) -> Callable[[], Encoder]:
    """Broadcast a ``.json`` or ``.model`` tokenizer file and return a loader for tasks to call.

    With ``by_ranks``, byte-level BPE uses tiktoken wherever it produces the same token ids, which
    is about three times as fast.
    """
    path = Path(path or get_default_tokenizer_path())
    if (
        path.suffix not in (".json", ".model")
        or path.stat().st_size > MAX_TOKENIZER_BYTES
    ):
        raise ValueError(f"{path} is not a .json or .model file of at most 64 MiB")
    is_json = path.suffix == ".json"
    broadcast = spark.sparkContext.broadcast({"content": path.read_bytes()})

    def load_encoder() -> Encoder:
        # Workers cache broadcast values, so later tasks on the same worker reuse the encoder.
        cache = broadcast.value
        if "encoder" not in cache:
            content = cache["content"]
            cache["encoder"] = (
                _load_json_encoder(content, by_ranks)
                if is_json
                else _load_sentencepiece_encoder(content)
            )
        return cache["encoder"]

    return load_encoder


class Encoder:
    """Encodes texts to the same ids as ``encode_batch`` on unsplit text, adding no special tokens.

    ``prefix`` is prepended to every non-empty text. ``token_bytes`` holds the byte length of each
    token id, which lets many words be encoded as one string and split back into words afterwards.
    """

    def __init__(
        self,
        encode_batch: Callable[[list[str]], Sequence[Sequence[int]]],
        prefix: str = "",
        token_bytes: np.ndarray | None = None,
    ):
        self._encode_batch = encode_batch
        self._prefix = prefix
        self._token_bytes = token_bytes
        expected = list(encode_batch([prefix + _PROBE_TEXT])[0])
        for separators in (b" \n", b" ", b""):
            self.separators = separators
            if self.ids(pa.array([_PROBE_TEXT]))[0].tolist() == expected:
                break

    def lengths(self, texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> np.ndarray:
        """Return the token count of each text."""
        words, text_offsets = self._words(texts)
        token_counts = [np.zeros(0, np.int64)]
        for batch in _iter_word_batches(words, batch_bytes):
            token_counts.append(
                self._encode(batch.dictionary)[1][batch.indices.to_numpy()]
            )
        return np.diff(sizes_to_offsets(np.concatenate(token_counts))[text_offsets])

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        words, text_offsets = self._words(texts)
        chunks = [pa.array([], pa.large_list(pa.uint32()))]
        for batch in _iter_word_batches(words, BATCH_BYTES):
            ids, token_counts = self._encode(batch.dictionary)
            chunks.append(
                pa.LargeListArray.from_arrays(sizes_to_offsets(token_counts), ids).take(
                    batch.indices
                )
            )
        encoded_words = pa.concat_arrays(chunks)
        return (
            encoded_words.values.to_numpy(),
            encoded_words.offsets.to_numpy()[text_offsets],
        )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at every safe boundary; return the words and each text's offset into them."""
        if self._prefix:
            texts = pa.array(
                [text and self._prefix + text for text in texts.to_pylist()]
            )
        data, offsets = texts_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        for separator in self.separators:
            positions = np.flatnonzero(data[1:-1] == separator) + 1
            before = data[positions - 1]
            after = data[positions + 1]
            is_boundary[positions] = _IS_WORD_START[after] & ~np.isin(
                before, _SPACE_END_BYTES
            )
        # Never split at a text's last byte, because the byte after it belongs to the next text.
        is_boundary[np.maximum(offsets - 1, 0)] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return bytes_to_texts(data, boundaries), np.searchsorted(boundaries, offsets)

    def _encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words and the token count of each word."""
        if self._token_bytes is None:
            return self._encode_each(words)
        data, offsets = texts_to_bytes(words)
        starts = offsets[:-1]
        can_append = np.isin(data[starts], list(self.separators)) & (
            np.diff(offsets) > 1
        )
        can_append &= _IS_WORD_START[data.take(starts + 1, mode="clip")]
        can_append[::_WORDS_PER_RUN] = False
        ids, _ = self._encode_each(
            bytes_to_texts(data, np.append(starts[~can_append], len(data)))
        )
        return ids, np.diff(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, token_counts = [np.zeros(0, np.uint32)], []
        for batch_slice in bounded_slices(
            np.diff(texts_to_bytes(texts)[1]), _MAX_BYTES_PER_CALL
        ):
            encoded = self._encode_batch(texts[batch_slice].to_pylist())
            ids.append(np.concatenate(encoded, dtype=np.uint32, casting="unsafe"))
            token_counts += map(len, encoded)
        return np.concatenate(ids), np.array(token_counts, np.int64)


def _iter_word_batches(
    words: pa.Array, batch_bytes: int
) -> Iterator[pa.DictionaryArray]:
    """Yield dictionary-encoded batches of about ``batch_bytes``. A long text may span several."""
    for batch_slice in bounded_slices(np.diff(texts_to_bytes(words)[1]), batch_bytes):
        yield words[batch_slice].dictionary_encode()


def _load_sentencepiece_encoder(content: bytes) -> Encoder:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    # Most models add a dummy space prefix to their input, which replaces the word's leading space.
    prefix = " " if processor.normalize("a") == "\u2581a" else ""

    def encode_batch(texts: list[str]) -> list[list[int]]:
        return processor.encode(
            [text.removeprefix(prefix) for text in texts], num_threads=1
        )

    return Encoder(encode_batch, prefix)


def _load_json_encoder(content: bytes, by_ranks: bool) -> Encoder:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    spec = json.loads(content)
    if not _is_plain_byte_level(spec):
        return Encoder(encode_batch)
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = _build_byte_ranks(
        {k: v for k, v in spec["model"]["vocab"].items() if k not in added_tokens}
    )
    token_to_id = {
        **ranks,
        **{token.encode(): token_id for token, token_id in added_tokens.items()},
    }
    token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int64)
    token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
    if not (by_ranks and _merges_are_in_id_order(spec["model"])):
        return Encoder(encode_batch, token_bytes=token_bytes)

    tiktoken_encoding = tiktoken.Encoding(
        "ranks",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )

    def encode(text: str) -> Sequence[int]:
        if _SAFE_TEXT_PATTERN.fullmatch(text) and not any(
            token in text for token in added_tokens
        ):
            return tiktoken_encoding.encode_to_numpy(text, disallowed_special=())
        return encode_batch([text])[0]

    return Encoder(lambda texts: list(map(encode, texts)), token_bytes=token_bytes)


def _is_plain_byte_level(spec: dict) -> bool:
    """Return whether the tokenizer is lossless byte-level BPE with standard pre-tokenization."""
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    return (
        spec["model"].get("type") == "BPE"
        and not spec.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not spec["model"].get("end_of_word_suffix")
        and not spec["model"].get("continuing_subword_prefix")
        and spec["model"]["vocab"].keys()
        >= set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        and all(
            re.fullmatch(r"<\S+>", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in spec["added_tokens"]
        )
    )


def _merges_are_in_id_order(model: dict) -> bool:
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return bool((np.diff([model["vocab"]["".join(pair)] for pair in pairs]) > 0).all())


def _build_byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Map raw token bytes to ranks, undoing the escaping of unprintable bytes as U+0100 and up."""
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    unicode_to_byte = dict(enumerate(unprintable, start=0x100))
    return {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }
