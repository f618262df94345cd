"""Sparse 0/1 matrices in compressed rows, as needed to link the tokens of two tokenizers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Incidence:
    """``columns[starts[i]:starts[i + 1]]`` are the columns of the ones in row ``i``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def ranges(cls, first: np.ndarray, last: np.ndarray, width: int) -> Incidence:
        """Row ``i`` has ones from ``first[i]`` up to but without ``last[i]``."""
        starts = np.concatenate(([0], np.cumsum(last - first)))
        columns = np.arange(starts[-1]) + np.repeat(first - starts[:-1], last - first)
        return cls(starts, columns, width)

    def transposed(self) -> Incidence:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        order = np.argsort(self.columns, kind="stable")
        counts = np.bincount(self.columns, minlength=self.width)
        return Incidence(np.concatenate(([0], np.cumsum(counts))), rows[order], len(self.starts) - 1)

    def product(self, other: Incidence) -> tuple[np.ndarray, np.ndarray]:
        """Places (row, column) of the ones in the product of both matrices, each once, in order.

        Row by row: a row of the product joins the rows of ``other`` that the own
        row's columns name. All rows are expanded at once.
        """
        taken = np.diff(other.starts)[self.columns]
        rows = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), taken)
        within = np.arange(len(rows)) - np.repeat(np.cumsum(taken) - taken, taken)
        columns = other.columns[np.repeat(other.starts[self.columns], taken) + within]
        places = np.unique(rows * max(other.width, 1) + columns)
        return places // max(other.width, 1), places % max(other.width, 1)
