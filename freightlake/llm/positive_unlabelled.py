"""Positive-unlabelled (PU) learning: train a linear classifier without negative labels.

The class prior is estimated as in Garg et al., "Mixture proportion estimation and PU learning",
NeurIPS 2021. Training follows Kiryo et al., "Positive-unlabeled learning with non-negative risk
estimator", NeurIPS 2017.
"""

from dataclasses import dataclass

import numpy as np

from freightlake.llm.logistic import fit_logistic, sigmoid

_BOUND_FAILURE_PROBABILITY = 0.1
_LEARNING_RATES = np.linspace(0.5, 0, 2_000)
_MOMENTUM = 0.9
_RIDGE = 0.2


@dataclass(frozen=True)
class Histogram:
    """Bins of similar rows, each with its mean features and its positive and unlabelled row counts.

    ``in_first_half`` splits the bins into two folds with no rows in common.
    """

    features: np.ndarray
    positives: np.ndarray
    unlabelled: np.ndarray
    in_first_half: np.ndarray

    def estimate_prior(self) -> float:
        """Estimate the class prior: the fraction of unlabelled rows that are positive.

        Bins are scored by a labelled-vs-unlabelled classifier fitted on the other fold. The top bins are
        almost all positive, so their ratio of unlabelled to positive mass estimates the prior. The cutoff
        minimises that ratio's upper confidence bound. The estimate is then lowered by one standard error:
        overestimating the prior causes false positives, while a slight underestimate is harmless.
        """
        counts = self.positives + self.unlabelled
        scores = np.empty(len(self.features))
        for fold in (self.in_first_half, ~self.in_first_half):
            coefficients = fit_logistic(
                self.features[fold], (self.positives / counts)[fold], counts[fold]
            )
            scores[~fold] = self.features[~fold] @ coefficients
        _, ranks = np.unique(-scores, return_inverse=True)
        cumulative_counts = np.cumsum(
            [np.bincount(ranks, n) for n in (self.positives, self.unlabelled)], 1
        )
        totals = cumulative_counts[:, -1]
        fractions = cumulative_counts.T[cumulative_counts.all(axis=0)] / totals

        confidence_margin = np.sqrt(
            np.log(4 / _BOUND_FAILURE_PROBABILITY) / (2 * totals)
        ).sum()
        best_fractions = fractions[
            np.argmin((fractions[:, 1] + confidence_margin) / fractions[:, 0])
        ]
        relative_error = np.sqrt(
            ((1 - best_fractions) / (best_fractions * totals)).sum()
        )
        return float(
            min(best_fractions[1] / best_fractions[0] * np.exp(-relative_error), 1.0)
        )

    def minimise_risk(self, prior: float) -> np.ndarray:
        """Return the coefficients that minimise the non-negative PU risk under the sigmoid loss.

        The negative-class risk is the risk on unlabelled rows minus the contribution of their positives.
        An estimate below zero can only come from overfitting, so it triggers a gradient ascent step.
        """
        positive_mass = prior * self.positives / self.positives.sum()
        negative_mass = self.unlabelled / self.unlabelled.sum() - positive_mass
        coefficients, velocity = np.zeros((2, self.features.shape[1]))
        for learning_rate in _LEARNING_RATES:
            probs = sigmoid(self.features @ coefficients)
            is_overfitted = negative_mass @ probs < 0
            cost = -negative_mass if is_overfitted else negative_mass - positive_mass
            gradient = self.features.T @ (cost * probs * (1 - probs))
            velocity = (
                _MOMENTUM * velocity
                + gradient
                + _RIDGE * coefficients / self.positives.sum()
            )
            coefficients = coefficients - learning_rate * velocity
        return coefficients
