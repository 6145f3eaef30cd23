"""Simple tree matching (Yang, "Identifying syntactic differences between two programs", 1991).

Two nodes match only if their labels are equal, their parents match and sibling order is preserved.
The best such matching is found top down, by aligning the children of each matched pair.
"""

from __future__ import annotations

from typing import NamedTuple

# Bonus for two leaves with the same mark, added to the one point that every matched pair scores.
_MARK_BONUS = 3


class LabelledTree(NamedTuple):
    """An ordered, labelled tree. Matching favours leaves that share the same optional ``mark``."""

    label: str
    children: tuple[LabelledTree, ...] = ()
    mark: int = 0

    @staticmethod
    def of(nested: list) -> LabelledTree:
        """Deserialize a tree from its JSON representation as nested lists."""
        label, children, mark = nested
        return LabelledTree(label, tuple(map(LabelledTree.of, children)), mark)

    def size(self) -> int:
        return 1 + sum(child.size() for child in self.children)

    def pruned(self, max_depth: int, max_children: int) -> LabelledTree:
        """Return a copy limited to ``max_depth`` and the first ``max_children`` of each node."""
        children = self.children[: max_children if max_depth else 0]
        return self._replace(
            children=tuple(
                child.pruned(max_depth - 1, max_children) for child in children
            )
        )


class TreeMatcher:
    """Matches trees and caches the alignments, since pages of a site repeat the same structure."""

    def __init__(self) -> None:
        self._known: dict[
            tuple[LabelledTree, LabelledTree], tuple[int, dict[int, int]]
        ] = {}

    def score(self, left: LabelledTree, right: LabelledTree) -> int:
        """Return the number of node pairs in the best matching, plus the bonus for equal marks."""
        if left.label != right.label:
            return 0
        bonus = _MARK_BONUS if left.mark and left.mark == right.mark else 0
        return (
            1
            + bonus
            + (self._align(left, right)[0] if left.children and right.children else 0)
        )

    def partners(self, left: LabelledTree, right: LabelledTree) -> dict[int, int]:
        """Map the index of each matched child of ``right`` to its match's index in ``left``."""
        return self._align(left, right)[1]

    def merge(self, left: LabelledTree, right: LabelledTree) -> LabelledTree:
        """Return the union of both trees, merging each matched pair into a single node."""
        alignment = self.partners(left, right)
        children = []
        left_cursor = 0
        for right_index, child in enumerate(right.children):
            if right_index in alignment:
                children += left.children[left_cursor : alignment[right_index]]
                left_cursor = alignment[right_index] + 1
                child = self.merge(left.children[left_cursor - 1], child)
            children.append(child)
        return LabelledTree(
            left.label,
            (*children, *left.children[left_cursor:]),
            left.mark or right.mark,
        )

    def _align(
        self, left: LabelledTree, right: LabelledTree
    ) -> tuple[int, dict[int, int]]:
        if cached := self._known.get((left, right)):
            return cached
        scores = [[0] * (len(right.children) + 1)]
        for left_child in left.children:
            prev_row, row = scores[-1], [0]
            for j, right_child in enumerate(right.children):
                row.append(
                    max(
                        row[j],
                        prev_row[j + 1],
                        prev_row[j] + self.score(left_child, right_child),
                    )
                )
            scores.append(row)

        alignment = {}
        i = len(left.children)
        j = len(right.children)
        while i and j:
            if scores[i][j] == scores[i - 1][j]:
                i -= 1
            elif scores[i][j] == scores[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                alignment[j] = i
        return self._known.setdefault((left, right), (scores[-1][-1], alignment))
