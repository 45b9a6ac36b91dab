"""Joint cross-validation of word selection and classifiers.

Spark's ``CrossValidator`` can tune the same stages, but refits the whole pipeline for each setting.
The words selected at a higher share threshold are a subset of those at a lower one, so this module
counts and encodes each fold once and fits the models for all thresholds in the same passes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from emberkit.functions.vectors import sparse_entries
from emberkit.operators.learning.bayes import fit_bernoulli_models
from emberkit.operators.learning.logistic import fit_logistic_models
from emberkit.operators.ordering import with_row_number
from emberkit.operators.text.stages import WordSelector
from emberkit.runtime import MaterializedTable, run_concurrently

_FITTERS = {"bayes": fit_bernoulli_models, "logistic": fit_logistic_models}


@dataclass(frozen=True)
class Trial:
    """Per-fold document, feature and correct prediction counts for a model and share threshold."""

    model: str
    min_share: float
    documents: tuple[int, ...]
    features: tuple[int, ...]
    correct: tuple[int, ...]

    @property
    def accuracy(self) -> float:
        """The mean accuracy across folds."""
        return fmean(
            num_correct / size
            for num_correct, size in zip(self.correct, self.documents)
        )


def with_folds(documents: DataFrame, key: str, folds: int) -> DataFrame:
    """Add ``fold``, stratified by ``label`` and assigned round-robin in order of unique ``key``."""
    numbered = with_row_number(documents.select(key, "label"), [key], "turn", ["label"])
    return documents.join(
        numbered.select(key, (col("turn") % folds).alias("fold")), key
    )


def _evaluate_fold(
    documents: DataFrame, fold: int, shares: Sequence[float], selector: WordSelector
) -> dict[tuple[str, float], tuple[int, int, int]]:
    """Return the fold size, feature count and correct prediction count per model and share."""
    is_held_out = col("fold") == fold
    selector_model = selector.fit(
        documents.filter(~is_held_out), {selector.minShare: min(shares)}
    )
    feature_subsets = {share: selector_model.fitted.reaching(share) for share in shares}
    columns = col("label").cast("int"), *sparse_entries(selector_model.getOutputCol())
    encoded = MaterializedTable(
        selector_model.transform(documents).select("fold", *columns)
    )
    train = encoded.frame.filter(~is_held_out)
    num_features = len(selector_model.fitted.words)
    models = {
        (name, share): model
        for name, fit in _FITTERS.items()
        for share, model in fit(train, num_features, feature_subsets).items()
    }
    correct_exprs = [
        count_if(model.predicts_one() == (col("label") == 1))
        for model in models.values()
    ]
    size, *correct_counts = (
        encoded.frame.filter(is_held_out).agg(count("*"), *correct_exprs).first()
    )
    encoded.discard()
    return {
        key: (size, len(feature_subsets[key[1]]), num_correct)
        for key, num_correct in zip(models, correct_counts)
    }


def cross_validate(
    documents: DataFrame, folds: int, shares: Sequence[float], selector: WordSelector
) -> list[Trial]:
    """Evaluate both classifiers at each share on materialized ``(words, label, fold)`` documents.

    Word selection and model fitting use only the training folds. Every fold must contain both
    labels.
    """
    tasks = [
        partial(_evaluate_fold, documents, fold, shares, selector)
        for fold in range(folds)
    ]
    results = run_concurrently(documents.sparkSession, *tasks)
    return [
        Trial(*key, *zip(*(result[key] for result in results))) for key in results[0]
    ]


def select_best_trials(trials: Sequence[Trial]) -> list[Trial]:
    """Return each model's most accurate trial, to 9 decimals; ties go to the higher share."""
    ranked = sorted(
        trials, key=lambda trial: (round(trial.accuracy, 9), trial.min_share)
    )
    return list({trial.model: trial for trial in ranked}.values())
