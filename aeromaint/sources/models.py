"""Saving and loading the fitted pipeline."""

from __future__ import annotations

from pyspark.ml import PipelineModel


class ModelNotFound(FileNotFoundError):
    """Raised when no loadable model exists at a path."""


def save_model(model: PipelineModel, path: str) -> str:
    """Write the model to ``path``, replacing any model saved there before."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a saved model; a missing or damaged folder raises ``ModelNotFound``."""
    try:
        return PipelineModel.load(path)
    except Exception as exc:
        raise ModelNotFound(f"no loadable model at {path}: {type(exc).__name__}") from exc
