"""Scale a table by row and column factors so that it meets given totals.

Whether such factors exist is decided first, in exact arithmetic.  Newton's
method then finds them, in a number of steps that hardly depends on how close
the totals are to ones that no table meets.
"""

from __future__ import annotations

import numpy as np


def _route(kept: np.ndarray, amounts: np.ndarray, row: int, column: int) -> list[tuple[int, int]] | None:
    """Cells to lower and raise in turn, so that cell (row, column) can grow at equal totals.

    Only positive cells are lowered.  None if there is no such chain.
    """
    row_from: dict[int, int] = {}
    column_from: dict[int, int] = {}
    queue = [column]
    for at in queue:
        for r in np.flatnonzero(amounts[:, at] > 0).tolist():
            if r in row_from:
                continue
            row_from[r] = at
            if r == row:
                chain = [(r, at)]
                while at != column:
                    r = column_from[at]
                    chain += [(r, at), (r, row_from[r])]
                    at = row_from[r]
                return chain
            for c in np.flatnonzero(kept[r]).tolist():
                if c != column and c not in column_from:
                    column_from[c] = r
                    queue.append(c)
    return None


def can_be_scaled(kept: np.ndarray, amounts: np.ndarray) -> bool:
    """Whether factors exist that give a table the row and column totals of ``amounts``.

    ``kept`` marks the positive cells of the table to scale; ``amounts`` are exact
    integers, 0 elsewhere.  Factors exist if some table with these totals is
    positive in every kept cell whose row and column totals are not zero.
    """
    amounts = amounts.copy()
    for row, column in np.argwhere(amounts < 0).tolist():
        while amounts[row, column] < 0:
            chain = _route(kept, amounts, row, column)
            if chain is None:
                return False
            step = min(-amounts[row, column], *(amounts[cell] for cell in chain[::2]))
            amounts[row, column] += step
            for i, cell in enumerate(chain):
                amounts[cell] += step if i % 2 else -step
    needed = kept & (amounts.sum(axis=1) > 0)[:, None] & (amounts.sum(axis=0) > 0)
    return all(_route(kept, amounts, row, column) for row, column in np.argwhere(needed & (amounts == 0)).tolist())


def _first_of_parts(linked: np.ndarray) -> list[int]:
    """One column of each connected part of a symmetric matrix of links."""
    first, seen = [], np.zeros(len(linked), bool)
    for start in range(len(linked)):
        if not seen[start]:
            first.append(start)
            reached = np.arange(len(linked)) == start
            while (reached & ~seen).any():
                new = reached & ~seen
                seen |= new
                reached |= linked[new].any(axis=0)
    return first


def scaled(seeds: np.ndarray, rows: np.ndarray, columns: np.ndarray, tolerance: float) -> np.ndarray:
    """``seeds`` times a factor for each row and column, with the given positive totals.

    The factors must exist, see ``can_be_scaled``.  Rows are met exactly.  Ends when
    columns are met within ``tolerance``, or as closely as floating point allows.
    """
    with np.errstate(divide="ignore"):
        logs = np.log(seeds)
    factors = np.zeros(len(columns))
    first = None
    last_error = np.inf
    with np.errstate(divide="raise", invalid="raise"):
        while True:
            table = logs + factors
            table = np.exp(table - table.max(axis=1, keepdims=True))
            table *= (rows / table.sum(axis=1))[:, None]
            short = columns - table.sum(axis=0)
            error = np.abs(short / columns).max()
            if error <= tolerance:
                return table
            # The slope of column totals by the logarithms of factors: minus what columns share through rows,
            # with the diagonal as a sum, which loses no digits.
            shared = table.T @ (table / rows[:, None])
            np.fill_diagonal(shared, 0)
            slope = np.diag(shared.sum(axis=1)) - shared
            if first is None:
                first = _first_of_parts((seeds > 0).T.astype(float) @ (seeds > 0) > 0)
            # Only ratios of factors within a connected part count, so one of each part stays as it is.
            slope[first, first] += columns[first]
            scale = 1 / np.sqrt(np.diag(slope))
            step = scale * np.linalg.solve(slope * scale[:, None] * scale, short * scale)
            width = np.ptp(step)
            if width < 0.1 and error >= last_error:
                return table
            last_error = error if width < 0.1 else np.inf
            # Steps of this length always come closer, from any start.
            factors += step * (np.log1p(width) / width if width > 0 else 1)
