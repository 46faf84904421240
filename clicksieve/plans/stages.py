"""Run the end-to-end pipeline from landed API responses to scores in resumable stages."""

import logging
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from clicksieve.config import DEFAULTS, Settings
from clicksieve.operators.activity import project_events
from clicksieve.plans import exports, features, scoring, subscribers, training
from clicksieve.schemas import CLEAN_SUBSCRIBERS, DECODED_ACTIVITY, SCORES, SUBSCRIBERS
from clicksieve.sources.inputs import read_activity_pages, read_subscriber_pages
from clicksieve.sources.output import Output

logger = logging.getLogger(__name__)


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the six stages from landed responses to scores, skipping completed stages.

    Each stage reads upstream results from the output directory, and is marked complete only
    once all its outputs are published. Rerun with the same directory to resume an interrupted
    run; use a new directory for new input.

    Raises:
        FileExistsError: The output directory holds a run with a different ``data_dir`` or settings.
    """
    output = Output(spark, output_dir)
    subscriber_responses = read_subscriber_pages(spark, data_dir)
    activity_responses = read_activity_pages(spark, data_dir)
    _check_and_record_run_arguments(
        output, {"data_dir": str(data_dir), **asdict(settings)}
    )

    def load_active_subscribers() -> DataFrame:
        return output.load_table(exports.ACTIVE_SUBSCRIBERS, SUBSCRIBERS)

    def load_events(table_name: str) -> DataFrame:
        return project_events(output.load_table(table_name, DECODED_ACTIVITY))

    # The last stage, deployment, takes the longest, so it is split into two resumable steps.
    stages: dict[str, Callable[[], object]] = {
        "1-subscribers": lambda: exports.publish_active_subscribers(
            subscriber_responses, output
        ),
        "2-sample": lambda: subscribers.publish_sample(
            load_active_subscribers(), output, settings
        ),
        "3-sample-log": lambda: exports.publish_activity(
            exports.SAMPLE_ACTIVITY,
            activity_responses,
            output.load_table(subscribers.SAMPLE, CLEAN_SUBSCRIBERS),
            output,
        ),
        "4-sample-features": lambda: features.publish_features(
            features.SAMPLE_FEATURES,
            load_events(exports.SAMPLE_ACTIVITY),
            output,
            settings,
        ),
        "5-detectors": lambda: training.publish_detectors(output, settings),
        "6a-full-log": lambda: exports.publish_eligible_activity(
            activity_responses, load_active_subscribers(), output, settings
        ),
        "6b-scores": lambda: scoring.publish_scores(
            load_events(exports.ELIGIBLE_ACTIVITY),
            load_active_subscribers(),
            output,
            settings,
        ),
    }
    marker_dir = output.folder / "finished_stages"
    completed_stages = marker_dir.names()
    for name, run_stage in stages.items():
        if name in completed_stages:
            logger.info("stage %s is finished already", name)
            continue
        logger.info("running stage %s", name)
        run_stage()
        marker_dir.write_text(name, "")
    return output.load_table(scoring.BOT_SCORES, SCORES)


def _check_and_record_run_arguments(output: Output, run_args: dict) -> None:
    """Record the run's arguments, and prevent a run with different ones from reusing its stages."""
    try:
        previous_args = output.load_report("started_with")
    except FileNotFoundError:
        output.report("started_with", run_args)
        return
    if previous_args != run_args:
        raise FileExistsError(
            f"{output.folder.path} holds a run that was started with {previous_args}"
        )
