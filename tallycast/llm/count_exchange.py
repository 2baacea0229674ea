"""Compute global key counts and return them to the data blocks that contain each key.

Keys are uniformly distributed 64-bit hashes. There are too many to shuffle as individual rows, so
they are sent as packed arrays. Each hash range has a reducer (``station``) that sums its counts. In
an all-to-all exchange, the number of arrays would grow quadratically with the data until each held
a single key. Instead, blocks and reducers share an id space, and each hop replaces one digit of the
sender's id (``asker``) with that of the key's hash range, as in a butterfly network. Intermediate
reducers pre-aggregate equal keys, and the totals are returned along the same path.

Each reducer therefore reads at most ``fan_out`` rows, holding about as many keys as one block,
regardless of corpus size or key skew.
"""

import itertools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tallycast.llm.arrays import Ragged, lengths_to_offsets

# A block of a million keys still sends a kilobyte per row, and two hops support 67 million blocks.
MAX_FAN_OUT = 1 << 13

_REQUEST_SCHEMA = "station bigint, asker bigint, keys binary, counts binary"
_RESPONSE_SCHEMA = "station bigint, asker bigint, totals binary"
# A key's high bits select its hash range; the low six bytes identify it within that range.
_KEY_BYTES, _LAST_HOP_BYTES = 8, 6


@dataclass(frozen=True)
class CountExchange:
    """A butterfly network whose block and reducer ids are ``n_hops`` digits in base ``fan_out``."""

    fan_out: int
    n_hops: int

    @classmethod
    def among(cls, n_blocks: int, max_fan_out: int = MAX_FAN_OUT) -> "CountExchange":
        """Build a network for zero-based block ids, minimising hops first and then fan-out."""
        if max_fan_out < 2:
            raise ValueError("max_fan_out must be at least 2")
        n_hops = next(n for n in itertools.count(1) if max_fan_out**n >= n_blocks)
        return cls(next(n for n in itertools.count(1) if n**n_hops >= n_blocks), n_hops)

    def answers(
        self,
        blocks: GroupedData,
        count_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    ) -> GroupedData:
        """Return each block's responses, to cogroup with ``blocks`` and read via ``unpack_totals``.

        ``blocks`` must be grouped by block id only. ``count_keys`` returns a block's distinct keys,
        sorted and unsigned, and their counts. A block with no keys gets no responses.
        """

        def build_requests(
            group_key: tuple[pa.Scalar, ...], block: pa.Table
        ) -> pa.Table:
            return self._questions(1, group_key[0].as_py(), *count_keys(block))

        return self._answered(blocks.applyInArrow(build_requests, _REQUEST_SCHEMA), 1)

    def _answered(self, questions: DataFrame, hop: int) -> GroupedData:
        if hop == self.n_hops:
            responses = questions.groupBy("station").applyInArrow(
                _aggregate_counts, _RESPONSE_SCHEMA
            )
            return responses.groupBy("asker")

        def forward_requests(requests: pa.Table) -> pa.Table:
            keys, counts, _ = _merge_requests(requests, _KEY_BYTES)
            return self._questions(
                hop + 1, requests["station"][0].as_py(), keys, counts
            )

        reducers = questions.repartition("station").groupBy("station")
        responses = self._answered(
            reducers.applyInArrow(forward_requests, _REQUEST_SCHEMA), hop + 1
        )
        return (
            reducers.cogroup(responses)
            .applyInArrow(_propagate_totals, _RESPONSE_SCHEMA)
            .groupBy("asker")
        )

    def _questions(
        self, hop: int, sender_id: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Partition sorted keys into one request per next-hop reducer. Ids ascend with the keys."""
        stride = self.fan_out ** (self.n_hops - hop)
        hash_ranges = ((keys >> 32) * self.fan_out**self.n_hops >> 32).astype(np.int64)
        leading_digits, sizes = np.unique(hash_ranges // stride, return_counts=True)
        offsets = lengths_to_offsets(sizes)
        key_width = _LAST_HOP_BYTES if hop == self.n_hops else _KEY_BYTES
        key_bytes = (
            keys.astype("<u8")
            .view(np.uint8)
            .reshape(-1, _KEY_BYTES)[:, :key_width]
            .ravel()
        )
        return pa.table(
            {
                "station": leading_digits * stride + sender_id % stride,
                "asker": np.full(len(sizes), sender_id),
                "keys": Ragged(key_bytes, offsets * key_width).pack(),
                "counts": Ragged(counts.astype(np.float32), offsets).pack(),
            }
        )


def unpack_totals(answers: pa.Table) -> np.ndarray:
    """Return one sender's totals in key order as float32, which is exact up to 2 ** 24."""
    return Ragged.unpack(answers.sort_by("station")["totals"], np.float32).values


def _merge_requests(
    questions: pa.Table, key_width: int
) -> tuple[np.ndarray, np.ndarray, Ragged]:
    """Return the distinct keys, their summed counts, and each request's indices into those keys."""
    counts, offsets = Ragged.unpack(questions["counts"], np.float32)
    key_bytes = Ragged.unpack(questions["keys"], np.uint8).values.reshape(-1, key_width)
    keys = np.pad(key_bytes, ((0, 0), (0, _KEY_BYTES - key_width))).view("<u8").ravel()
    distinct_keys, key_indices = np.unique(keys, return_inverse=True)
    return distinct_keys, np.bincount(key_indices, counts), Ragged(key_indices, offsets)


def _aggregate_counts(questions: pa.Table) -> pa.Table:
    _, totals, key_indices = _merge_requests(questions, _LAST_HOP_BYTES)
    return _build_responses(questions, totals.astype(np.float32), key_indices)


def _propagate_totals(questions: pa.Table, answers: pa.Table) -> pa.Table:
    return _build_responses(
        questions, unpack_totals(answers), _merge_requests(questions, _KEY_BYTES)[2]
    )


def _build_responses(
    questions: pa.Table, totals: np.ndarray, key_indices: Ragged
) -> pa.Table:
    request_totals = Ragged(totals[key_indices.values], key_indices.offsets)
    return questions.select(["station", "asker"]).append_column(
        "totals", request_totals.pack()
    )
