"""A pairwise conditional random field (CRF) on arbitrary graphs, using loopy belief propagation.

A node's unary potential is the sum of its feature weights. Edges of the same type share a pairwise
potential table. Arrays are indexed by label on the first axis, and 0 is the background (no) label.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

_MESSAGE_PASSING_ITERATIONS = 8
# Fraction of the previous message retained in each update, to prevent oscillation on cycles.
_DAMPING = 0.2
_CUE_PRECISION = 0.9
# Training margin that makes cues robust to negative features they never co-occurred with.
_CUE_MARGIN = 3.0


@dataclass(frozen=True)
class Graph:
    """CRF input: a row of feature keys per template, and two rows of node indices per edge type.

    The first ``cues`` templates may provide positive evidence for a label; the rest only negative.
    """

    features: np.ndarray
    cues: int
    edges: Sequence[np.ndarray]


@dataclass(frozen=True)
class ConditionalRandomField:
    """Pairwise CRF. ``weights`` has a column per known feature and a final zero one for unknowns."""

    features: pd.Index
    weights: np.ndarray
    potentials: np.ndarray

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label at each node."""
        unary_scores = self._scores(self._columns(graph))
        return _softmax(self._propagate(unary_scores, graph.edges, np.matmul)[0])

    def best_labels(self, graph: Graph) -> np.ndarray:
        """Return each node's label in the most likely joint (MAP) assignment."""
        unary_scores = self._scores(self._columns(graph))
        return self._propagate(unary_scores, graph.edges, _max_product)[0].argmax(0)

    def may_start_label(self, cue_features: np.ndarray) -> np.ndarray:
        """Return a mask of nodes whose ``cue_features`` include positive evidence for a label.

        :meth:`fit` constrains edges to only propagate labels, so a graph with no such node stays
        unlabeled. If any edge potential does favor a label, the mask is true for every node.
        """
        if (self.potentials > self.potentials[:, :1, :1]).any():
            return np.ones(cue_features.shape[1], bool)
        positive_features = self.features[(self.weights > self.weights[0]).any(0)[:-1]]
        return (
            pd.Index(cue_features.ravel(), copy=False)
            .isin(positive_features)
            .reshape(cue_features.shape)
            .any(0)
        )

    @staticmethod
    def fit(
        graph: Graph,
        labels: np.ndarray,
        label_count: int,
        *,
        steps: int = 80,
        l2_penalty: float = 0.1,
        min_feature_count: int = 4,
        min_cue_support: int = 12,
    ) -> ConditionalRandomField:
        """Maximize the likelihood of ``labels`` with Adam, using beliefs as approximate marginals.

        Edge potentials are clipped so no label pair scores above background at both endpoints.
        Otherwise a dense subgraph could reinforce a label without any cue. To avoid spurious cues,
        a feature may have a positive weight for a label only if they co-occur at least
        ``min_cue_support`` times and the feature rarely occurs with other labels.
        """
        keys, counts = np.unique(graph.features, return_counts=True)
        known_features = pd.Index(keys[counts >= min_feature_count])
        model = ConditionalRandomField(
            known_features,
            np.zeros((label_count, len(known_features) + 1)),
            np.zeros((len(graph.edges), label_count, label_count)),
        )
        feature_indices = model._columns(graph)
        targets = np.eye(label_count)[:, labels]
        support = model._sums_by_feature(feature_indices[: graph.cues], targets)
        is_cue = support >= np.maximum(min_cue_support, _CUE_PRECISION * support.sum(0))
        params = (model.weights, model.potentials)
        moments = [np.zeros((2, *param.shape)) for param in params]
        margins = _CUE_MARGIN * is_cue[:, feature_indices[: graph.cues]].any(1)
        for step in range(1, steps + 1):
            gradients = model._gradients(feature_indices, graph.edges, targets, margins)
            for param, gradient, (first_moment, second_moment) in zip(
                params, gradients, moments, strict=True
            ):
                gradient -= l2_penalty * param
                first_moment += 0.2 * (gradient - first_moment)
                second_moment += 0.1 * (gradient**2 - second_moment)
                param += (
                    0.5
                    * (1 - step / (steps + 1))
                    * first_moment
                    / (np.sqrt(second_moment) + 1e-8)
                )
            model.weights[0] = model.potentials[:, 0, 0] = 0
            np.minimum(model.weights, 0, out=model.weights, where=~is_cue)
            np.minimum(model.potentials, 0, out=model.potentials)
        return model

    def _columns(self, graph: Graph) -> np.ndarray:
        indices = self.features.get_indexer(graph.features.ravel()).reshape(
            graph.features.shape
        )
        return np.where(indices < 0, len(self.features), indices)

    def _scores(self, feature_indices: np.ndarray) -> np.ndarray:
        return sum(self.weights.take(template, axis=1) for template in feature_indices)

    def _propagate(
        self,
        unary_scores: np.ndarray,
        edges: Sequence[np.ndarray],
        product_fn: Callable[..., np.ndarray],
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return log-beliefs and, per edge type, the log-messages to first and second endpoints."""
        beliefs = unary_scores
        messages = [
            np.zeros((2, len(unary_scores), endpoints.shape[1])) for endpoints in edges
        ]
        for _ in range(_MESSAGE_PASSING_ITERATIONS):
            new_beliefs = unary_scores.copy()
            for endpoints, incoming, table in zip(
                edges, messages, np.exp(self.potentials), strict=True
            ):
                first, second = _cavity_beliefs(beliefs, endpoints, incoming)
                new_messages = [product_fn(table, second), product_fn(table.T, first)]
                incoming *= _DAMPING
                incoming += (1 - _DAMPING) * np.log(new_messages)
                for label, totals in enumerate(new_beliefs):
                    totals += np.bincount(
                        endpoints.ravel(), incoming[:, label].ravel(), len(totals)
                    )
            beliefs = new_beliefs
        return beliefs, messages

    def _gradients(
        self,
        feature_indices: np.ndarray,
        edges: Sequence,
        targets: np.ndarray,
        margins: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return gradients as observed minus expected counts of features and label pairs."""
        beliefs, messages = self._propagate(
            self._scores(feature_indices) - margins, edges, np.matmul
        )
        pairwise_gradients = []
        for endpoints, incoming, table in zip(
            edges, messages, np.exp(self.potentials), strict=True
        ):
            first, second = _cavity_beliefs(beliefs, endpoints, incoming)
            expected = table * (first / (first * (table @ second)).sum(0) @ second.T)
            pairwise_gradients.append(
                targets[:, endpoints[0]] @ targets[:, endpoints[1]].T - expected
            )
        return self._sums_by_feature(
            feature_indices, targets - _softmax(beliefs)
        ), np.stack(pairwise_gradients)

    def _sums_by_feature(
        self, feature_indices: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Sum ``values`` per label and known feature over the nodes that have that feature."""
        num_columns = len(self.features) + 1
        sums = [
            np.bincount(
                feature_indices.ravel(), np.tile(row, len(feature_indices)), num_columns
            )
            for row in values
        ]
        return np.stack(sums) * (np.arange(num_columns) < len(self.features))


def _cavity_beliefs(
    beliefs: np.ndarray, endpoints: np.ndarray, incoming: np.ndarray
) -> list[np.ndarray]:
    """Return the beliefs at both endpoints of each edge, excluding that edge's own messages."""
    return [
        _softmax(beliefs.take(endpoints[side], axis=1) - incoming[side])
        for side in (0, 1)
    ]


def _max_product(table: np.ndarray, beliefs: np.ndarray) -> np.ndarray:
    return (table[:, :, None] * beliefs).max(1)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(0))
    return exp_scores / exp_scores.sum(0)
