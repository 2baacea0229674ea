"""Byte-level BPE encoding and decoding with a published rank file.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the BPE encoding of
its own bytes (van Antwerpen and Neubeck, 2024). The encoder therefore takes the longest match at
each position and backtracks on an incompatible pair. Only one valid sequence ends at each position,
so no position is visited twice and the running time is linear in the length of a pre-token.
"""

import base64
import functools
import itertools
import re
import struct
import weakref
from collections.abc import Callable, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.llm.arrays import Ragged
from tallycast.llm.memory import release_freed_memory
from tallycast.llm.rows import text_or_empty, unique_column_name
from tallycast.sources.workers import configure_executors

# Splits text into pre-tokens: contractions, words, numbers, symbols and whitespace. Merges never
# cross a pre-token boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_TYPE = np.dtype("<u4")

# Letters and numbers assigned after Unicode 16. Tokenizers built on that version treat them as
# symbols, and our token ids must match theirs.
_NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_CHARS = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
)
_PRETOKEN_PATTERN = regex.compile(
    re.sub(r"\\p\{.\}", rf"[\g<0>--[{_NEWER_UNICODE_CHARS}]]", SPLIT_PATTERN),
    regex.VERSION1,
)
# UTF-8 lead bytes of whitespace characters. Some non-whitespace characters share these bytes.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_MEMO_BYTES = 20 << 20
# Upper bound on the memory used by a dict entry with an integer key.
_ENTRY_BYTES = 160
# Intermediate arrays use about 12 times the size of the text slice being encoded.
_SLICE_BYTES = 1 << 20
_N_IDS = _NO_MERGE = 1 << 32
# Sentinel id that precedes the first token of a pre-token.
_START = -1


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file on the submitting machine. Each line has a base64 token and its rank."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


class _PairCache(dict):
    """Cache of a method's results for token id pairs, limited to about ``_MEMO_BYTES``.

    When full, it evicts the newer half, since frequent keys tend to be inserted early. It holds a
    weak reference to the method's instance, so both are freed as soon as a worker releases it.
    """

    def __init__(self, method):
        self._function = functools.partial(
            method.__func__, weakref.proxy(method.__self__)
        )

    def __missing__(self, key: int) -> bool:
        if len(self) * _ENTRY_BYTES >= _MEMO_BYTES:
            for _ in range(len(self) // 2):
                self.popitem()
        self[key] = result = self._function(key)
        return result


class _SegmentCache:
    """LFU cache of token ids per segment, held in Arrow arrays and limited to ``_MEMO_BYTES``."""

    def __init__(self):
        self._segments = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int64)

    def ids_of(self, segments: pa.Array, encode_fn: Callable[[str], bytes]) -> pa.Array:
        """Return each segment's packed ids, calling ``encode_fn`` once per distinct cache miss."""
        dict_array = segments.dictionary_encode()
        distinct = dict_array.dictionary
        cache_indices = np.full(len(dict_array.dictionary), -1)
        # Probe with the cache so the hash table is built on the batch, not on the whole cache.
        batch_indices = pc.index_in(self._segments, distinct).fill_null(-1).to_numpy()
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(batch_indices) + np.arange(len(misses))

        packed = pa.array(
            (encode_fn(segment.as_py()) for segment in misses), pa.binary()
        )
        self._segments = pa.concat_arrays([self._segments, misses])
        self._ids = pa.concat_arrays([self._ids, packed])
        self._uses = np.append(self._uses, np.zeros(len(misses), np.int64))
        self._uses[cache_indices] += np.bincount(dict_array.indices)
        ids = self._ids.take(cache_indices).take(dict_array.indices)
        while (
            self._segments.nbytes + self._ids.nbytes + self._uses.nbytes > _MEMO_BYTES
        ):
            most_used = np.argsort(-self._uses)[: len(self._uses) * 3 // 4]
            self._segments, self._ids = self._segments.take(most_used), self._ids.take(
                most_used
            )
            self._uses = self._uses[most_used]
        return ids


class Vocabulary:
    """A tokenizer's ranks. Tokens are stored as Latin-1 strings so the automaton can index them."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if len(set(ranks.values())) < len(ranks):
            raise ValueError("a rank is its token's id, so no two tokens may share one")
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._max_length = max(map(len, self._ranks))

    def encode(self, text: str) -> bytes:
        """Encode text as ids packed as ``ID_TYPE``. Special tokens are treated as plain text."""
        return self.encode_batch(pa.array([text.encode()], pa.string()))[0].as_py()

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts. Only uncached segments are converted to Python strings."""
        release_freed_memory()
        step = max(len(texts) * _SLICE_BYTES // max(texts.nbytes, 1), 1)
        starts = range(0, max(len(texts), 1), step)
        return pa.concat_arrays(
            [self._encode_slice(texts.slice(start, step)) for start in starts]
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to bytes."""
        return pa.array([self._unpack(row.as_py()) for row in packed_ids], pa.binary())

    def _encode_slice(self, texts: pa.Array) -> pa.Array:
        segments, text_offsets = _split_segments(texts)
        ids, offsets = Ragged.unpack(
            self._known_segments.ids_of(segments, self._pack), np.uint8
        )
        return Ragged(ids, offsets[text_offsets]).pack()

    def _unpack(self, packed: bytes) -> bytes:
        ids = np.frombuffer(packed, ID_TYPE)
        table = self._token_table
        tokens = table.take(np.minimum(ids, len(table) - 1))
        if tokens.null_count:
            unknown = ids[tokens.is_null().index(True).as_py()]
            raise ValueError(f"token id {unknown} is not in the vocabulary")
        # Arrow stores values contiguously, so the data buffer is already the concatenated tokens.
        return tokens.buffers()[2][: tokens.total_values_length].to_pybytes()

    def _pack(self, segment: str) -> bytes:
        if segment.isascii() and segment.removeprefix(" ").isalpha():
            return self._pack_piece(segment)
        return b"".join(map(self._pack_piece, _PRETOKEN_PATTERN.findall(segment)))

    def _pack_piece(self, pretoken: str) -> bytes:
        data = pretoken.encode().decode("latin-1")
        ids = [self._ranks[data]] if data in self._ranks else self._backtrack(data)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _backtrack(self, data: str) -> list[int]:
        """Encode a pre-token, searching for matches only where a compatible token ends."""
        longest_match = self._automaton.longest_prefix
        get_rank = self._ranks.get
        is_compatible = self._fitting_pairs
        max_length = self._max_length
        length = len(data)
        ids, starts = [_START], []
        start, end = 0, longest_match(data[:max_length])
        while start < length:
            rank = get_rank(data[start:end])
            if rank is not None and is_compatible[ids[-1] * _N_IDS + rank]:
                ids.append(rank)
                starts.append(start)
                start = end
                end = end + longest_match(data[end : end + max_length])
            elif end > start:
                end -= 1
            else:
                ids.pop()
                start, end = starts.pop(), start - 1
        return ids[1:]

    def _fits(self, pair_key: int) -> bool:
        """Check that merging the bytes of one or two tokens, lowest rank first, reproduces them."""
        pair = [
            self._tokens[rank] for rank in divmod(pair_key, _N_IDS) if rank != _START
        ]
        get_rank = self._ranks.get
        parts = list("".join(pair))
        ranks = [
            get_rank(left + right, _NO_MERGE)
            for left, right in itertools.pairwise(parts)
        ]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i > 0:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], _NO_MERGE)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], _NO_MERGE)
        return parts == pair

    @functools.cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self._ranks:
            automaton.add_word(token)
        automaton.make_automaton()
        return automaton

    @functools.cached_property
    def _known_segments(self) -> _SegmentCache:
        return _SegmentCache()

    @functools.cached_property
    def _fitting_pairs(self) -> _PairCache:
        return _PairCache(self._fits)

    @functools.cached_property
    def _tokens(self) -> list[str | None]:
        """Tokens indexed by id, with None for unused ids. The last entry covers all higher ids."""
        tokens: list[str | None] = [None] * (max(self._ranks.values()) + 2)
        for token, rank in self._ranks.items():
            tokens[rank] = token
        return tokens

    @functools.cached_property
    def _token_table(self) -> pa.Array:
        return pa.array(
            [token and token.encode("latin-1") for token in self._tokens], pa.binary()
        )


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into segments of whole pre-tokens; also return each text's first segment index.

    Splits only where ``SPLIT_PATTERN`` would regardless of context: before the last whitespace
    character preceding a visible one, after that whitespace unless it is a space, and between an
    ASCII letter and an ASCII non-letter. Most segments end up as a single pre-token.
    """
    data, offsets = Ragged.unpack(texts.cast(pa.string()), np.uint8)
    left, right = data[:-1], data[1:]
    is_space = left == ord(" ")
    is_last_ws = (
        is_space | (left >= ord("\t")) & (left <= ord("\r"))
    ) & ~_MAY_START_SPACE[right]
    # Trailing whitespace must not be treated as preceding the next text's first character.
    is_last_ws[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
    is_letter = _IS_ASCII_LETTER[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_last_ws
    is_boundary[1:-1] |= is_last_ws & ~is_space | is_letter[:-1] & ~is_letter[1:] & (
        right < 0x80
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(data, boundaries).pack().view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class Tokenizer:
    """Encodes and decodes rows without a shuffle, using a vocabulary that is broadcast once.

    ``token_ids`` is a binary column of little-endian uint32 ids, the layout training loaders
    memory-map. Null input is treated as empty in both directions and gives an empty result. Texts
    are never truncated. Rows are processed independently, so duplicates are preserved and empty
    input gives empty output. Input columns with the same name as an output column are overwritten.
    """

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        configure_executors(spark)
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids`` and ``n_tokens`` for ``text``. Equal ranks merge leftmost first."""
        vocabulary = self._vocabulary

        @F.arrow_udf("binary")
        def encode_texts(texts: pa.Array) -> pa.Array:
            return vocabulary.value.encode_batch(texts)

        return _counted(docs.withColumn("token_ids", encode_texts(text_or_empty())))

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a binary ``decoded`` column. Unknown ids raise an error."""
        vocabulary = self._vocabulary

        @F.arrow_udf("binary")
        def decode_ids(packed_ids: pa.Array) -> pa.Array:
            return vocabulary.value.decode(packed_ids)

        return encoded_df.withColumn(
            "decoded", decode_ids(F.coalesce("token_ids", F.lit(b"")))
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in a single UDF, so each task needs one Python worker, not two."""
        vocabulary = self._vocabulary

        @F.arrow_udf("token_ids binary, decoded binary")
        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = vocabulary.value.encode_batch(texts)
            decoded = vocabulary.value.decode(ids)
            return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

        tmp_col = unique_column_name(docs, "both")
        df = docs.withColumn(
            tmp_col, encode_and_decode.asNondeterministic()(text_or_empty())
        )
        output_cols = {name: F.col(tmp_col)[name] for name in ("token_ids", "decoded")}
        return _counted(df.withColumns(output_cols).drop(tmp_col))


def _counted(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "n_tokens", (F.length("token_ids") / ID_TYPE.itemsize).cast("bigint")
    )
