"""Single-node reference implementations of the metrics and model fitting, used to verify the Spark versions."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from linegauge.domain.features import FEATURES
from linegauge.domain.feeds import SENSOR_COLUMNS


def auc_roc(labels: np.ndarray, scores: np.ndarray) -> float:
    pairwise_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return ((pairwise_diffs > 0) + (pairwise_diffs == 0) / 2).mean()


def auc_pr(labels: np.ndarray, scores: np.ndarray) -> float:
    labels_by_threshold = [
        labels[scores >= threshold] for threshold in np.unique(scores)[::-1]
    ]
    precision = [group.mean() for group in labels_by_threshold]
    recall = [group.sum() / labels.sum() for group in labels_by_threshold]
    return np.trapezoid([precision[0], *precision], [0, *recall])


def best_threshold(labels: np.ndarray, scores: np.ndarray) -> float:
    def f1_score(threshold: float) -> float:
        return (
            2
            * labels[scores >= threshold].sum()
            / ((scores >= threshold).sum() + labels.sum())
        )

    return max((percent / 100 for percent in range(1, 100)), key=f1_score)


def rank_error(values: np.ndarray, estimate: float, quantile: float) -> float:
    """Return the distance between the target rank for `quantile` and the nearest rank of `estimate` in `values`."""
    ranks = (
        np.flatnonzero(np.isclose(np.sort(values), estimate, rtol=1e-12, atol=1e-12))
        + 1
    )
    return np.abs(ranks - quantile * len(values)).min()


def finite_values(column: pd.Series) -> np.ndarray:
    values = column.to_numpy(dtype=float)
    return values[np.isfinite(values)]


def slot(pdf: pd.DataFrame, feature: str, fill_value: float) -> np.ndarray:
    column, is_indicator, category = feature.partition("=")
    if is_indicator:
        return (pdf[column] == category).to_numpy(dtype=float)
    return np.nan_to_num(
        pdf[column].to_numpy(dtype=float),
        nan=fill_value,
        posinf=fill_value,
        neginf=fill_value,
    )


@dataclass
class ReferenceModel:
    """Reference logistic regression model. `terms` maps each feature to its imputation value and scale."""

    terms: dict[str, tuple[float, float]]
    coefficients: np.ndarray
    intercept: float

    def inputs(self, pdf: pd.DataFrame) -> np.ndarray:
        return np.column_stack(
            [
                slot(pdf, name, fill_value) / scale
                for name, (fill_value, scale) in self.terms.items()
            ]
        )

    def probabilities(self, pdf: pd.DataFrame) -> np.ndarray:
        return 1 / (1 + np.exp(-self.inputs(pdf) @ self.coefficients - self.intercept))

    def objective(self, pdf: pd.DataFrame, reg_param: float, l1_ratio: float) -> float:
        labels = pdf.is_defective.to_numpy()
        margins = self.inputs(pdf) @ self.coefficients + self.intercept
        loss = _balanced_sample_weights(labels) @ (
            np.logaddexp(0, margins) - labels * margins
        )
        penalty = (
            l1_ratio * np.abs(self.coefficients).sum()
            + (1 - l1_ratio) * (self.coefficients**2).sum() / 2
        )
        return loss + reg_param * penalty


def _balanced_sample_weights(labels: np.ndarray) -> np.ndarray:
    return 1 / (2 * np.bincount(labels)[labels])


def fit_feature_terms(
    pdf: pd.DataFrame,
    numeric_cols=(*SENSOR_COLUMNS, *FEATURES),
    categorical_cols=("line_id", "shift"),
    min_variance=0.01,
):
    fill_values = {
        name: (
            0.0
            if name.startswith("count_")
            else np.quantile(finite_values(pdf[name]), 0.5, method="lower")
        )
        for name in numeric_cols
    }
    fill_values |= {
        f"{column}={category}": 0.0
        for column in categorical_cols
        for category in pdf[column].unique()
    }
    variances = {
        name: slot(pdf, name, fill_value).var(ddof=1)
        for name, fill_value in fill_values.items()
    }
    return {
        name: (fill_values[name], np.sqrt(variance))
        for name, variance in variances.items()
        if variance > min_variance
    }


def fit_reference_model(
    pdf: pd.DataFrame, reg_param: float, l1_ratio: float, terms: dict | None = None
) -> ReferenceModel:
    """Fit a class-weighted elastic-net logistic regression by running proximal gradient descent to convergence."""
    terms = terms or fit_feature_terms(pdf)
    model = ReferenceModel(terms, np.zeros(len(terms)), 0.0)
    labels = pdf.is_defective.to_numpy()
    features = model.inputs(pdf)
    sample_weights = _balanced_sample_weights(labels)
    feature_means = sample_weights @ features
    design_matrix = np.column_stack([features - feature_means, np.ones(len(pdf))])
    penalty_mask = np.append(np.ones(len(terms)), 0)
    step_size = (
        4
        / np.linalg.eigvalsh(
            design_matrix.T @ (design_matrix * sample_weights[:, None])
        ).max()
    )
    params = np.zeros(len(penalty_mask))
    prev_params = np.ones(len(penalty_mask))
    while np.abs(params - prev_params).max() > 1e-8:
        updated = params - step_size * design_matrix.T.dot(
            sample_weights * (1 / (1 + np.exp(-design_matrix.dot(params))) - labels)
        )
        soft_thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * reg_param * l1_ratio * penalty_mask, 0
        )
        prev_params = params
        params = soft_thresholded / (
            1 + step_size * reg_param * (1 - l1_ratio) * penalty_mask
        )
    return ReferenceModel(terms, params[:-1], params[-1] - feature_means @ params[:-1])
