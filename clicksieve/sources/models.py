"""Save and load detectors. Each forest is stored with the fill values it needs for scoring."""

import json
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.ml.classification import RandomForestClassificationModel

from clicksieve.concurrency import map_concurrently
from clicksieve.operators.features import FillValues
from clicksieve.operators.forest import Detector
from clicksieve.sources.versions import Versions

_MANIFEST = "detectors.json"


def save_detectors(versions: Versions, detectors: Mapping[str, Detector]) -> None:
    """Publish detectors, keyed by label set, as one version."""
    manifest = {
        name: {"fill_values": asdict(detector.fill), "problem": detector.problem}
        for name, detector in detectors.items()
    }
    forests = {name: d.forest for name, d in detectors.items() if d.forest is not None}
    with versions.publish() as folder:
        folder.write_text(_MANIFEST, json.dumps(manifest, indent=2))
        map_concurrently(
            folder.spark,
            lambda name: forests[name].save(f"{folder.path}/{name}"),
            forests,
        )


def load_detectors(versions: Versions) -> dict[str, Detector]:
    """Load the detectors from the latest published version."""
    folder = versions.latest()
    manifest = json.loads(folder.read_text(_MANIFEST))

    def load(name: str) -> Detector:
        skip_reason = manifest[name]["problem"]
        forest = (
            None
            if skip_reason
            else RandomForestClassificationModel.load(f"{folder.path}/{name}")
        )
        return Detector(
            forest, FillValues(**manifest[name]["fill_values"]), skip_reason
        )

    return dict(zip(manifest, map_concurrently(folder.spark, load, manifest)))
