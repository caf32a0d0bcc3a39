"""Generative label model that combines noisy labelling functions (voters) into a posterior label.

Inspired by Ratner et al., "Data Programming" (2016). Conditioned on the latent label, each voter
may depend on one other, following the tree that best explains their correlation (Chow and Liu,
1968). This avoids double-counting correlated voters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 100

# Priors for the positive class rate and for how often a voter fires on negatives and on positives.
# Each has a pseudo-count of one document.
POSITIVE_CLASS_PRIOR = 0.02
PRIOR_FIRE_RATES = (0.001, 0.1)


@dataclass(frozen=True)
class LabelModel:
    """``joint[y, i, a, j, b]`` is the probability of label y, vote a by voter i and vote b by j.

    ``parents[j]`` is voter j's parent in the dependency tree; the root is its own parent.
    """

    joint: np.ndarray
    parents: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each pattern, where bit j is voter j's vote."""
        votes = _unpack_votes(patterns, len(self.parents))
        marginals = self._single()
        log_joint = np.zeros((2, len(patterns)))
        for voter, parent in enumerate(self.parents):
            log_joint += np.log(
                self.joint[:, parent, votes[:, parent], voter, votes[:, voter]]
            )
            if parent != voter:
                log_joint -= np.log(marginals[:, parent, votes[:, parent]])
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))

    def accuracies(self) -> np.ndarray:
        """Return the probability that each voter agrees with the label."""
        marginals = self._single()
        return marginals[0, :, 0] + marginals[1, :, 1]

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between voters, controlling for the label."""
        fire_probs = self._single()[:, :, 1]
        class_probs = self._single()[:, 0].sum(axis=1)
        expected = np.einsum("yi,yj,y->ij", fire_probs, fire_probs, 1 / class_probs)
        covariance = self.joint[:, :, 1, :, 1].sum(axis=0) - expected
        stddev = np.sqrt(covariance.diagonal())
        return covariance / np.outer(stddev, stddev)

    def _single(self) -> np.ndarray:
        return np.einsum("yiaia->yia", self.joint)


def fit_label_model(
    patterns: np.ndarray, unlabelled: np.ndarray, labelled: np.ndarray, n_voters: int
) -> LabelModel:
    """Fit the model by expectation-maximisation on a histogram of vote patterns.

    ``unlabelled[p]`` counts the unlabelled documents with pattern p, and ``labelled[y, p]`` counts
    those with known label y. Labelled data is optional. Because it identifies the two classes, the
    unlabelled counts are scaled down if their total exceeds the labelled total.
    """
    votes = _unpack_votes(patterns, n_voters)
    if 0 < labelled.sum() < unlabelled.sum():
        unlabelled = unlabelled * labelled.sum() / unlabelled.sum()
    posterior = 1 - 0.3 ** votes.sum(axis=1)
    for _ in range(MAX_ITERATIONS):
        joint = _estimate_joint(
            votes, labelled + unlabelled * np.stack([1 - posterior, posterior])
        )
        model = LabelModel(joint, _build_dependency_tree(joint))
        previous = posterior
        posterior = model.posterior(patterns)
        if np.allclose(previous, posterior, rtol=0, atol=1e-6):
            break
    return model


def _unpack_votes(patterns: np.ndarray, n_voters: int) -> np.ndarray:
    return (np.asarray(patterns, np.int64)[:, None] >> np.arange(n_voters) & 1).astype(
        np.int8
    )


def _estimate_joint(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Estimate the smoothed pairwise joint distribution from per-label pattern weights."""
    n_voters = votes.shape[1]
    one_hot = np.stack([1 - votes, votes], axis=2).reshape(len(votes), 2 * n_voters)
    tables = []
    for weight, class_prior, fire_rate in zip(
        weights, (1 - POSITIVE_CLASS_PRIOR, POSITIVE_CLASS_PRIOR), PRIOR_FIRE_RATES
    ):
        vote_prior = np.array([1 - fire_rate, fire_rate])
        prior = np.kron(1 - np.eye(n_voters), np.outer(vote_prior, vote_prior))
        prior += np.kron(np.eye(n_voters), np.diag(vote_prior))
        conditional = ((one_hot.T * weight) @ one_hot + prior) / (weight.sum() + 1)
        tables.append(conditional * (weight.sum() + class_prior) / (weights.sum() + 1))
    return np.reshape(tables, (2, n_voters, 2, n_voters, 2))


def _build_dependency_tree(joint: np.ndarray) -> np.ndarray:
    """Build the maximum spanning tree on label-conditional mutual information, rooted at voter 0."""
    marginals = np.einsum("yiaia->yia", joint)
    independent = np.einsum(
        "yia,yjb,y->yiajb", marginals, marginals, 1 / marginals[:, 0].sum(axis=1)
    )
    log_ratio = np.log(joint / independent, where=joint > 0, out=np.zeros_like(joint))
    mutual_info = np.einsum("yiajb,yiajb->ij", joint, log_ratio).round(12)
    parents = np.zeros(len(mutual_info), int)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        edge_weights = np.where(np.outer(in_tree, ~in_tree), mutual_info, -np.inf)
        parent, voter = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        parents[voter], in_tree[voter] = parent, True
    return parents
