"""Small dense routines for Chebyshev-filtered subspace iteration (Zhou and Saad, 2007).

A block of vectors is multiplied by a matrix polynomial that damps the unwanted eigenvalues, then
rotated to the best approximate eigenvectors in its span. The caller decides where the block is stored.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np

ChebyshevStep = tuple[float, float, float]


def chebyshev_degree(lower: float, cutoff: float, upper: float, max_gain: float) -> int:
    """Return the highest degree that amplifies ``upper`` by at most ``max_gain`` relative to ``[lower, cutoff]``."""
    scaled_upper = (2 * upper - cutoff - lower) / (cutoff - lower)
    return int(math.acosh(max_gain) / max(math.acosh(max(scaled_upper, 1.0)), 1e-9))


def chebyshev_steps(
    lower: float, cutoff: float, upper: float, max_gain: float, max_degree: int
) -> list[ChebyshevStep]:
    """Return the coefficients ``a, b, c`` for each step of ``next = a * M @ current + b * current + c * previous``.

    The polynomial is 1 at ``upper`` and as small as possible on ``[lower, cutoff]``. Its degree is the highest
    that amplifies ``upper`` by at most ``max_gain`` relative to that interval, which preserves the block's rank.
    """
    centre = (cutoff + lower) / 2
    radius = (cutoff - lower) / 2
    scaled_upper = (upper - centre) / radius
    degree = max(1, min(max_degree, chebyshev_degree(lower, cutoff, upper, max_gain)))
    ratio = 1 / scaled_upper
    steps = [(ratio / radius, -centre * ratio / radius, 0.0)]
    for _ in range(degree - 1):
        previous_ratio = ratio
        ratio = 1 / (2 * scaled_upper - ratio)
        steps.append(
            (2 * ratio / radius, -2 * centre * ratio / radius, -previous_ratio * ratio)
        )
    return [tuple(map(float, step)) for step in steps]


def apply_chebyshev_filter(
    matmul: Callable[[np.ndarray], np.ndarray],
    block: np.ndarray,
    steps: Sequence[ChebyshevStep],
) -> np.ndarray:
    """Apply the polynomial filter to a block. Buffers are reused because allocation costs as much as the arithmetic."""
    current = block.copy()
    previous = np.zeros_like(block)
    for a, b, c in steps:
        product = matmul(current)
        previous *= c
        previous += np.multiply(product, a, out=product)
        previous += np.multiply(current, b, out=product)
        previous, current = current, previous
    return current


def chebyshev_moments(
    matmul: Callable[[np.ndarray], np.ndarray], probes: np.ndarray, n_products: int
) -> np.ndarray:
    """Estimate the traces of a matrix's Chebyshev polynomials from random-sign ``probes``, two per matrix product."""
    previous, current = probes, matmul(probes)
    moments = [float(probes.size), np.sum(previous * current, dtype=float)]
    for _ in range(n_products - 1):
        previous, current = current, 2 * matmul(current) - previous
        moments += [
            2 * np.sum(previous * x, dtype=float) - moments[parity]
            for parity, x in enumerate((previous, current))
        ]
    return np.array(moments) / probes.shape[1]


def estimated_eigenvalues(moments: np.ndarray, ranks: Sequence[int]) -> np.ndarray:
    """Estimate the eigenvalues at ``ranks`` (largest first) with the kernel polynomial method (Weisse et al., 2006)."""
    degrees = np.arange(1, len(moments))
    step = np.pi / (len(moments) + 1)
    damping = (
        (np.pi - step * degrees) * np.cos(step * degrees)
        + step * np.sin(step * degrees) / np.tan(step)
    ) / np.pi
    angles = np.linspace(0, np.pi, 8 * len(moments))
    counts = (
        moments[0] * angles
        + 2 * np.sin(np.outer(angles, degrees)) @ (damping * moments[1:] / degrees)
    ) / np.pi
    return np.cos(np.interp(ranks, np.maximum.accumulate(counts), angles))


def rayleigh_ritz(
    gram: np.ndarray, projected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Ritz values in descending order and the rotation that maps a block ``Y`` to its Ritz vectors.

    ``gram`` is ``Y.T @ Y`` and ``projected`` is ``Y.T @ M @ Y``. Numerically null directions are dropped.
    """
    scale = 1 / np.sqrt(np.maximum(np.diag(gram), 1e-300))
    gram = gram * scale * scale[:, None]
    try:
        # The first factorisation only checks that the block has full rank, with a safety margin.
        np.linalg.cholesky(gram - 1e-12 * np.eye(len(gram)))
        whitening = np.linalg.inv(np.linalg.cholesky(gram)).T
    except np.linalg.LinAlgError:
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        nonzero_mask = eigenvalues > 1e-13 * eigenvalues[-1]
        whitening = eigenvectors[:, nonzero_mask] / np.sqrt(eigenvalues[nonzero_mask])
    whitening = whitening * scale[:, None]
    ritz_values, rotation = np.linalg.eigh(whitening.T @ projected @ whitening)
    return ritz_values[::-1], whitening @ rotation[:, ::-1].copy()
