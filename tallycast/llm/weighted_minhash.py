"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010).

The probability that two weighted sets draw the same sample equals their weighted Jaccard
similarity: the sum of the element-wise minimum weights divided by the sum of the maximums.
"""

import functools

import numpy as np

from tallycast.llm.arrays import splitmix64

_UNIFORMS_PER_SAMPLE = 5
# Elements per chunk, chosen so the working arrays fit in the CPU cache.
_CHUNK_SIZE = 256


def draw_samples(
    elements: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return one 64-bit hash per sample, combining the chosen element and its quantised weight."""
    min_log_a = np.full(n_samples, np.inf, np.float32)
    samples = np.zeros(n_samples, np.uint64)
    sample_idx = np.arange(n_samples)
    for start in range(0, len(elements), _CHUNK_SIZE):
        chunk = elements[start : start + _CHUNK_SIZE]
        u = _generate_uniforms(chunk, n_samples)
        r = -np.log(u[0] * u[1])
        c = -np.log(u[2] * u[3])
        beta = u[4]
        t = np.floor(
            np.log(weights[start : start + _CHUNK_SIZE], dtype=np.float32) / r + beta
        )
        log_a = np.log(c) - r * (t - beta + 1)
        min_idx = log_a.argmin(axis=1)
        chunk_samples = splitmix64(chunk[min_idx]) + t[sample_idx, min_idx].astype(
            np.int64
        ).view(np.uint64)
        samples = np.where(
            log_a[sample_idx, min_idx] < min_log_a, chunk_samples, samples
        )
        min_log_a = np.minimum(min_log_a, log_a[sample_idx, min_idx])
    return samples


def compute_band_keys(samples: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one signed 64-bit key per LSH band; sets share a key if all its samples match."""
    positional_hashes = splitmix64(
        splitmix64(samples) + np.arange(len(samples), dtype=np.uint64)
    )
    return positional_hashes.reshape(n_bands, -1).sum(axis=1).view(np.int64)


def _generate_uniforms(elements: np.ndarray, n_samples: int) -> list[np.ndarray]:
    """Generate uniform values in (0, 1), determined only by the sample index and the element."""
    uniforms = []
    for stream, multipliers in enumerate(_hash_multipliers(n_samples), 1):
        bits = multipliers[:, None] * splitmix64(elements + stream).astype(np.uint32)
        # Use the top 23 bits as the mantissa of a float in (1, 2), forced odd to exclude 1.
        bits >>= 9
        bits |= 0x3F800001
        uniforms.append(bits.view(np.float32) - 1)
    return uniforms


@functools.cache
def _hash_multipliers(n_samples: int) -> np.ndarray:
    hashes = splitmix64(
        np.arange(1, _UNIFORMS_PER_SAMPLE * n_samples + 1, dtype=np.uint64)
    )
    return (hashes.astype(np.uint32) | 1).reshape(_UNIFORMS_PER_SAMPLE, n_samples)
