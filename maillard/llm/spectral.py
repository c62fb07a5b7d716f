"""Eigenvectors of a symmetric matrix by spectral divide and conquer with polar decompositions."""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of ``a`` by the QDWH iteration: every singular value moves to 1.

    ``low`` is a lower bound of the singular values. Each step applies the rational function
    that lifts it most, by a QR decomposition and no inverse, so six steps suffice even for
    nearly singular matrices.
    """
    n = len(a)
    x = a / np.linalg.norm(a)
    try:
        low = max(1 / np.linalg.norm(np.linalg.inv(x)), EPS)
    except np.linalg.LinAlgError:
        low = EPS
    for _ in range(12):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        p = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))
        before, x = x, q / r * x + (p - q / r) / np.sqrt(r) * basis[:n] @ basis[n:].T
        low = min(low * (p + q * low**2) / (1 + r * low**2), 1.0)
        if 1 - low < 10 * EPS and np.linalg.norm(x - before) < np.cbrt(EPS):
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first k vectors span the eigenvectors above a shift, and k.

    The polar factor of the shifted matrix is 1 on these and -1 on the others, which gives
    their projector. The shift lies within the diagonal, hence between the extreme
    eigenvalues; if it meets one, the projector isn't clean and the next shift is tried.
    """
    n, diagonal = len(a), np.sort(np.diag(a))
    spread = max(diagonal[-1] - diagonal[0], np.linalg.norm(a - np.diag(np.diag(a))))
    for step in range(40):
        shift = np.median(diagonal) + spread * ((step + 1) // 2) * (-1) ** step * 0.013
        projector = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        k = round(np.trace(projector))
        if 0 < k < n and np.linalg.norm(projector @ projector - projector) < 1e-10 * n:
            # Two rounds of subspace iteration make the basis exact to the last digits.
            basis = np.eye(n)[:, np.argsort(-np.diag(projector))]
            for _ in range(2):
                basis = np.hstack([projector @ basis[:, :k], basis[:, k:] - projector @ basis[:, k:]])
                basis, _ = np.linalg.qr(basis)
            if np.linalg.norm(basis[:, :k].T @ a @ basis[:, k:]) <= 1e-12 * n * np.linalg.norm(a):
                return basis, k
    raise ArithmeticError("no shift separates the eigenvalues")


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and their unit eigenvectors as columns.

    A block whose eigenvalues are equal to rounding is not split further: any basis serves.
    """
    def parts(block: np.ndarray, basis: np.ndarray) -> list[np.ndarray]:
        off = np.linalg.norm(block - np.eye(len(block)) * np.trace(block) / len(block))
        if len(block) == 1 or off <= 4 * EPS * scale:
            return [basis]
        turn, k = _split(block)
        found = []
        for side in (turn[:, :k], turn[:, k:]):
            inner = side.T @ block @ side
            found += parts((inner + inner.T) / 2, basis @ side)
        return found

    scale = np.linalg.norm(a)
    vectors = np.hstack(parts(a, np.eye(len(a))))
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
