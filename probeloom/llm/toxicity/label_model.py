"""Generative label model with a latent class and a dependency tree over the voters.

Each voter fires with a probability that depends on the class and on at most one other voter. The
tree links the voters with the highest mutual information given the class (Chow and Liu 1968), so
redundant voters are not double-counted. All parameters are fitted by expectation maximisation (EM)
on vote pattern counts. The number of possible patterns is independent of corpus size.
"""

from dataclasses import dataclass

import numpy as np

UNLABELLED = -1

# Weak prior of a few pseudo-documents: voters rarely fire on clean texts and often on toxic ones.
_PRIOR_FIRING_RATES = np.array([0.005, 0.3])[:, None, None]
_PRIOR_TOXIC = 0.1
_PRIOR_DOCUMENTS = 4.0

# Convergence threshold on the per-document gain in log likelihood. The likelihood increases on
# every iteration and is bounded above, so EM always terminates.
_TOLERANCE = 1e-8


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters and voter statistics.

    `parents` holds the index of each voter's parent, or -1 if it has none.
    `firing` holds firing probabilities, indexed by [class, voter, parent fired].
    `accuracies` holds each voter's precision, or NaN if it never fired.
    `correlations` holds the within-class correlations between voters.
    """

    toxic_share: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, patterns: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return P(toxic) for each vote bitmask. Known labels override the estimate."""
        log_clean, log_toxic = self.log_joint(
            _unpack_votes(patterns, len(self.parents))
        )
        return np.where(labels == UNLABELLED, sigmoid(log_toxic - log_clean), labels)

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        rates = self.firing[
            :, np.arange(votes.shape[1]), _parent_votes(votes, self.parents)
        ]
        class_log_prior = np.log([[1 - self.toxic_share], [self.toxic_share]])
        return class_log_prior + np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)

    def log_prior(self) -> float:
        return _PRIOR_DOCUMENTS * sum(
            np.sum(prior * np.log(rate) + (1 - prior) * np.log1p(-rate))
            for prior, rate in (
                (_PRIOR_FIRING_RATES, self.firing),
                (_PRIOR_TOXIC, self.toxic_share),
            )
        )


def fit_label_model(
    patterns: np.ndarray, labels: np.ndarray, counts: np.ndarray, n_voters: int
) -> LabelModel:
    """Fit assuming independent voters, learn the tree from residual dependencies, then refit."""
    votes = _unpack_votes(patterns, n_voters)

    def class_weights(p_toxic: np.ndarray) -> np.ndarray:
        return counts * np.stack([1 - p_toxic, p_toxic])

    def run_em(p_toxic: np.ndarray, parents: np.ndarray) -> LabelModel:
        prev_objective = -np.inf
        while True:
            model = _estimate_parameters(votes, class_weights(p_toxic), parents)
            log_joint = np.where(
                [labels != 1, labels != 0], model.log_joint(votes), -np.inf
            )
            objective = counts @ np.logaddexp(*log_joint) + model.log_prior()
            if objective - prev_objective <= _TOLERANCE * (counts.sum() + 1):
                return model
            prev_objective = objective
            p_toxic = model.posterior(patterns, labels)

    initial_p_toxic = np.where(
        labels == UNLABELLED, 1 - 0.5 ** votes.sum(axis=1), labels
    )
    p_toxic = run_em(initial_p_toxic, np.full(n_voters, -1)).posterior(patterns, labels)
    return run_em(p_toxic, _learn_dependency_tree(votes, class_weights(p_toxic)))


def _unpack_votes(patterns: np.ndarray, n_voters: int) -> np.ndarray:
    return patterns[:, None] >> np.arange(n_voters) & 1


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents >= 0, votes[:, parents], 0)


def _estimate_parameters(
    votes: np.ndarray, weights: np.ndarray, parents: np.ndarray
) -> LabelModel:
    parent_one_hot = np.eye(2)[_parent_votes(votes, parents)]
    totals = weights.sum(axis=1)
    n_observed = np.einsum("cp,pvs->cvs", weights, parent_one_hot)
    n_fired = np.einsum("cp,pvs->cvs", weights, parent_one_hot * votes[:, :, None])
    firing = (n_fired + _PRIOR_DOCUMENTS * _PRIOR_FIRING_RATES) / (
        n_observed + _PRIOR_DOCUMENTS
    )
    toxic_share = (totals[1] + _PRIOR_DOCUMENTS * _PRIOR_TOXIC) / (
        totals.sum() + _PRIOR_DOCUMENTS
    )

    n_flags = weights @ votes
    with np.errstate(invalid="ignore", divide="ignore"):
        residuals = votes - np.nan_to_num(n_flags / totals[:, None])[:, None]
        covariances = sum((r.T * w) @ r for r, w in zip(residuals, weights))
        stddevs = np.sqrt(np.diag(covariances))
        correlations = np.nan_to_num(covariances / np.outer(stddevs, stddevs))
        return LabelModel(
            toxic_share, parents, firing, n_flags[1] / n_flags.sum(axis=0), correlations
        )


def _learn_dependency_tree(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the maximum spanning forest of conditional mutual information.

    Insignificant edges are pruned.
    """
    one_hot = np.eye(2)[votes]
    joint = (
        np.einsum("cp,pia,pjb->cijab", weights, one_hot, one_hot, optimize=True) + 1e-12
    )
    marginal_product = joint.sum(3, keepdims=True) * joint.sum(4, keepdims=True)
    gains = (
        joint * np.log(joint * joint.sum((3, 4), keepdims=True) / marginal_product)
    ).sum((0, 3, 4))
    # Bayesian information criterion (BIC) penalty for the two parameters that each edge adds.
    gains -= np.log(weights.sum() + 2)

    parents = np.full(len(gains), -1)
    visited = np.arange(len(gains)) == 0
    while not visited.all():
        edge_gains = np.where(np.outer(visited, ~visited), gains, -np.inf)
        parent, child = np.unravel_index(edge_gains.argmax(), edge_gains.shape)
        parents[child], visited[child] = (
            parent if edge_gains[parent, child] > 0 else -1
        ), True
    return parents
