"""The end-to-end streaming pipeline, from the raw topic through the classified topic to the five result topics."""

from reelmood.sources.models import ModelStore
from reelmood.sources.topics import CLASSIFIED_TOPIC, RAW_TOPIC, Broker
from reelmood.streaming.classification import (
    ModelSelector,
    classify_topic,
    newest_model,
)
from reelmood.streaming.runner import StreamJob
from reelmood.streaming.running_results import publish_running_results


def process_movies(
    broker: Broker,
    model_store: ModelStore,
    state_folder: str,
    raw_topic: str = RAW_TOPIC,
    classified_topic: str = CLASSIFIED_TOPIC,
    choose: ModelSelector = newest_model,
) -> list[StreamJob]:
    """Build the classification job and the results job, in dependency order.

    The jobs share only the classified topic, so each review is classified once regardless of the number of
    consumers, and either job can restart independently. ``state_folder`` holds both checkpoints and the
    quarantine table.
    """
    quarantine_path = f"{state_folder}/quarantine"
    checkpoint_root = f"{state_folder}/checkpoints"
    return [
        classify_topic(
            broker,
            model_store,
            quarantine_path,
            f"{checkpoint_root}/classify",
            raw_topic,
            classified_topic,
            choose,
        ),
        publish_running_results(broker, f"{checkpoint_root}/results", classified_topic),
    ]
