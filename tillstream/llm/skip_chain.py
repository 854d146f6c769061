"""A skip-chain conditional random field (CRF) that uses loopy belief propagation for inference and training.

Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities" (2004). Chain edges connect
adjacent tokens, and skip edges connect distant mentions of the same entity, which introduces cycles. Messages are
updated synchronously across all texts in a graph.
"""

from dataclasses import dataclass, replace

import numpy as np

MESSAGE_PASSES = 8


@dataclass(frozen=True)
class TokenGraph:
    """CRF input graph. Nodes have fixed-width `features`, `values` and an `allowed` label mask; edges are typed."""

    features: np.ndarray
    values: np.ndarray
    allowed: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    edge_types: np.ndarray


@dataclass(frozen=True)
class SkipChainCrf:
    """CRF with `weights` indexed by feature and label, and `edge_weights` by edge type and symmetric `pairings` matrix."""

    weights: np.ndarray
    edge_weights: np.ndarray
    pairings: np.ndarray

    def labels(self, graph: TokenGraph) -> np.ndarray:
        """Predict the most probable label for each node."""
        return self._propagate(graph)[0].argmax(axis=1)

    def marginals(self, graph: TokenGraph) -> tuple[np.ndarray, np.ndarray]:
        """Return the label marginals of each node and the pairwise marginals of each edge. Exact on trees."""
        beliefs, outgoing = self._propagate(graph)
        from_sources, from_targets = np.split(outgoing, 2)
        joint = (
            from_sources[:, :, None]
            * self._potentials()[graph.edge_types]
            * from_targets[:, None, :]
        )
        return _softmax(beliefs), joint / joint.sum(axis=(1, 2), keepdims=True)

    def fitted(
        self,
        graph: TokenGraph,
        labels: np.ndarray,
        steps: int = 200,
        l2_reg: float = 0.02,
    ) -> "SkipChainCrf":
        """Return a copy trained with AdaGrad on the likelihood of `labels`, with a Gaussian prior of precision `l2_reg`."""
        model = replace(
            self, weights=self.weights.copy(), edge_weights=self.edge_weights.copy()
        )
        one_hot = np.eye(self.weights.shape[1])[labels]
        pair_one_hot = one_hot[graph.sources, :, None] * one_hot[graph.targets, None, :]
        params = (model.weights, model.edge_weights)
        squared_grad_sums = [np.full(param.shape, 1e-9) for param in params]
        for _ in range(steps):
            node_probs, pair_probs = model.marginals(graph)
            grads = [-l2_reg * param for param in params]
            np.add.at(
                grads[0],
                graph.features,
                graph.values[:, :, None] * (one_hot - node_probs)[:, None, :],
            )
            np.add.at(
                grads[1],
                graph.edge_types,
                np.einsum("eab,pab->ep", pair_one_hot - pair_probs, self.pairings),
            )
            for param, grad, squared_grad_sum in zip(params, grads, squared_grad_sums):
                squared_grad_sum += grad**2
                param += grad / np.sqrt(squared_grad_sum)
        return model

    def _potentials(self) -> np.ndarray:
        return np.exp(np.tensordot(self.edge_weights, self.pairings, 1))

    def _propagate(self, graph: TokenGraph) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's log belief and, per directed edge, the sender's belief excluding the receiver's message."""
        scores = np.where(
            graph.allowed,
            np.einsum("nf,nfl->nl", graph.values, self.weights[graph.features]),
            -np.inf,
        )
        connected_nodes, senders = np.unique(
            np.concatenate([graph.sources, graph.targets]), return_inverse=True
        )
        reverse_edges = np.roll(np.arange(len(senders)), len(graph.sources))
        n_labels = scores.shape[1]
        edge_types = np.tile(graph.edge_types, 2)
        potentials = self._potentials()
        receiver_indices = (
            senders[reverse_edges, None] * n_labels + np.arange(n_labels)
        ).ravel()
        beliefs = scores[connected_nodes]
        messages = np.zeros((len(senders), n_labels))
        for _ in range(MESSAGE_PASSES):
            outgoing = _softmax(beliefs[senders] - messages[reverse_edges])
            messages = np.log(
                (outgoing @ potentials)[edge_types, np.arange(len(edge_types))]
            )
            beliefs = scores[connected_nodes] + np.bincount(
                receiver_indices, messages.ravel()
            ).reshape(-1, n_labels)
        scores[connected_nodes] = beliefs
        return scores, _softmax(beliefs[senders] - messages[reverse_edges])


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores_by_label = np.ascontiguousarray(scores.T)
    exp_scores = np.exp(scores_by_label - scores_by_label.max(axis=0))
    return (exp_scores / exp_scores.sum(axis=0)).T
