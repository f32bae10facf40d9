"""The topic's second consumer, which fans out every message to all monitoring sinks."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from skyledger.functions.frames import cached
from skyledger.monitoring.documents import (
    INDEX_COLUMNS,
    LIST_COLUMNS,
    STORE_NAME,
    append_to_list,
    decode_documents,
    index_documents,
)
from skyledger.sources.folders import Folder
from skyledger.sources.table import Table
from skyledger.sources.topic import Topic
from skyledger.streaming.runner import (
    AVAILABLE_NOW,
    Batch,
    Pace,
    batch_writer,
    run_streams,
)

# Takes a batch of documents and its label. Writes must be idempotent for a given label.
Sink = Callable[[DataFrame, str], None]


class MonitoringStores:
    """The document index, document list and consumer checkpoint, stored under one folder."""

    def __init__(self, folder: Folder, name: str = STORE_NAME):
        self.name = name
        self.index = Table(folder / "index", INDEX_COLUMNS)
        self.list = Table(
            folder / "list", f"{LIST_COLUMNS}, parsed boolean, doc string"
        )
        self.progress = folder / "progress"

    def sinks(self) -> list[Sink]:
        return [
            lambda documents, label: self.index.append_batch(
                index_documents(documents, self.name), label
            ),
            lambda documents, label: append_to_list(
                self.list, documents, self.name, label
            ),
            debug_sink(),
        ]


def debug_sink(num_rows: int = 5, max_width: int = 200) -> Sink:
    """Return a sink that prints the first `num_rows` documents of each batch."""
    return lambda documents, label: documents.show(num_rows, truncate=max_width)


def fan_out(
    topic: Topic,
    sinks: Sequence[Sink],
    checkpoint: Folder,
    trigger: Pace = AVAILABLE_NOW,
) -> None:
    """Decode each message once and write it to every sink.

    A partially written batch is retried with the same label, so sinks that already committed it skip it.
    """

    def write_batch(documents: DataFrame, batch: Batch) -> None:
        with cached(documents):
            for sink in sinks:
                sink(documents, batch.label)

    run_streams(
        batch_writer(
            decode_documents(topic.stream(checkpoint)), write_batch, checkpoint
        ),
        pace=trigger,
    )
