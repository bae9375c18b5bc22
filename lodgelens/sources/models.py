"""Save and load the language detection model in the warehouse."""

import uuid

from pyspark.ml.classification import NaiveBayesModel

from lodgelens.operators.language_detection import LanguageDetector
from lodgelens.sources.warehouse import Warehouse

_DETECTOR_NAME = "language_detector"


def save_detector(warehouse: Warehouse, detector: LanguageDetector) -> None:
    """Save a detector as the current version; previous versions remain readable."""
    model_dir = (
        f"_models/{_DETECTOR_NAME}/{uuid.uuid4().hex}" if detector.model else None
    )
    if model_dir:
        detector.model.save((warehouse.root / model_dir).path)
    warehouse.journal(_DETECTOR_NAME).add(
        {"codes": detector.codes, "folder": model_dir}
    )


def load_detector(warehouse: Warehouse) -> LanguageDetector:
    metadata = warehouse.journal(_DETECTOR_NAME).last
    if metadata is None:
        raise FileNotFoundError(f"{warehouse.root.path} holds no language detector")
    model_dir = metadata["folder"]
    model = (
        NaiveBayesModel.load((warehouse.root / model_dir).path) if model_dir else None
    )
    return LanguageDetector(metadata["codes"], model)
