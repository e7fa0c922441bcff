"""Tokenization of documents into pieces that fit the training context window."""

import os
from functools import cached_property, partial
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from arrears.llm.arrays import lengths_to_offsets, concat_ranges
from arrears.llm.batches import broadcast, map_batches, text_slices
from arrears.llm.text import Texts, Words

WINDOW = 2048
END_ID = 1
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_MAX_CACHED_BYTES = 2**26
_BATCH_BYTES = 2**21
_WORDS_PER_CALL = 2**9

# UTF-8 lead bytes that can start a whitespace or control character.
_WHITE_SPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_WORD_TERMINATORS = b".,;:!?#$%&*\n"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = WINDOW,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the token ids into full windows plus a remainder.

    ``tokenizer_file`` is a Hugging Face ``tokenizers`` file and defaults to ``DEFAULT_VOCABULARY`` under
    ``$TOKENIZER_DIR``. It is read once and broadcast. The tokenizer adds no special tokens.

    Returns ``doc_id``, ``start`` (the piece's token offset within the document), ``length``, ``doc_tokens``
    and ``ids`` (packed little-endian uint32). Null or empty text produces only ``end_id``. Every
    row is tokenized, including rows with a null or duplicate ``doc_id``.
    """
    path = Path(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    encoder = broadcast(docs.sparkSession, _Encoder(path.read_text(encoding="utf-8")))
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
    )
    rebatch = partial(text_slices, max_bytes=_BATCH_BYTES)
    return map_batches(
        texts, partial(_tokenize_batch, encoder, window, end_id), _PIECE_SCHEMA, rebatch
    )


class _Encoder:
    """Tokenizer wrapper with a per-worker word cache for byte-level tokenizers. Caching never changes the ids."""

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._forget()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token in a byte-level vocabulary, indexed by token id."""
        lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        if not _respects_word_boundaries(self._tokenizer):
            texts = column.fill_null("").to_pylist()
            ids = [
                np.array(
                    self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
                )
                for text in texts
            ]
            return np.concatenate(ids), lengths_to_offsets(
                [len(token_ids) for token_ids in ids]
            )

        chunks = _pretokenize(Texts.of(column))
        encoded = chunks.strings().dictionary_encode()
        cache_idx = self._entries(encoded.dictionary)[encoded.indices.to_numpy()]
        lengths = self._id_offsets[cache_idx + 1] - self._id_offsets[cache_idx]
        return (
            self._ids[concat_ranges(self._id_offsets[cache_idx], lengths)],
            lengths_to_offsets(lengths)[chunks.offsets],
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._ids, self._id_offsets = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _entries(self, chunks: pa.Array) -> np.ndarray:
        """Return each chunk's cache index, tokenizing and caching any misses. ``chunks`` must be distinct."""
        if (
            self._known.nbytes + self._ids.nbytes + self._id_offsets.nbytes
            > _MAX_CACHED_BYTES
        ):
            self._forget()
        cache_idx = np.full(len(chunks), -1)
        chunk_idx = pc.index_in(self._known, chunks).fill_null(-1).to_numpy()
        cache_idx[chunk_idx[chunk_idx >= 0]] = np.flatnonzero(chunk_idx >= 0)
        if len(cache_misses := chunks.filter(cache_idx < 0)):
            cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(cache_misses))
            self._learn(cache_misses)
        return cache_idx

    def _learn(self, chunks: pa.Array) -> None:
        words = chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = [words[start : start + _WORDS_PER_CALL]]
            ids += self._tokenizer.encode_batch_fast(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, "<u4")
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), Texts.of(chunks).offsets[1:]
        )
        self._id_offsets = np.append(self._id_offsets, len(self._ids) + ends)
        self._known, self._ids = pa.concat_arrays([self._known, chunks]), np.append(
            self._ids, ids
        )


def _pretokenize(texts: Texts) -> Words:
    """Split at guaranteed byte-level BPE boundaries: before a space preceding a visible character, and after a word."""
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[:-2] = (
        texts.among(b" ")[:-1] & ~texts.among(_WHITE_SPACE_LEAD_BYTES)[1:]
    )
    is_boundary[1:-1] |= (
        texts.among(ascii_letters.encode())[:-1] & texts.among(_WORD_TERMINATORS)[1:]
    )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words(
        texts.data,
        boundaries[:-1],
        boundaries[1:],
        np.searchsorted(boundaries, texts.offsets),
    )


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether this tokenizer's tokens are guaranteed not to cross a ``_pretokenize`` boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    may_cross_boundary = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or set(token.content.encode()) & set(b" " + _WORD_TERMINATORS)
        for token in added_tokens
    )
    return (
        is_plain_byte_level and tokenizer.normalizer is None and not may_cross_boundary
    )


def _tokenize_batch(
    encoder: Broadcast, window: int, end_id: int, batch: pa.RecordBatch
) -> tuple:
    ids, offsets = encoder.value.encode(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    doc_tokens = np.diff(offsets) + 1
    n_pieces = -(-doc_tokens // window)
    row = np.repeat(np.arange(len(batch)), n_pieces)
    start = concat_ranges(0, n_pieces) * window
    length = np.minimum(doc_tokens[row] - start, window)
    pieces = Texts(ids.tobytes(), lengths_to_offsets(4 * length)).each()
    return batch["doc_id"].take(row), start, length, doc_tokens[row], pieces
