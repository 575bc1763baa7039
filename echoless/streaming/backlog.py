"""Incremental backlog processing for folder topics.

Spark's built-in trigger limits count files and could split a commit, whose files are unordered. Bounding the stream
at an earlier commit instead keeps every commit intact without copying records.
"""

from pyspark.sql import DataFrame

from echoless.settings import rows_per_batch
from echoless.sources.folders import Folder
from echoless.sources.topics import FolderTopic


class BoundedTopicSource:
    """A job's view of a topic, bounded by ``before_commit`` (exclusive), or unbounded while that is None."""

    def __init__(self, topic: FolderTopic):
        self.topic = topic
        self.before_commit: int | None = None

    def stream(self) -> DataFrame:
        return self.topic.stream(self.before_commit)

    def stops(self, progress_dir: Folder) -> list[int]:
        """Return exclusive commit boundaries that limit each step to ``rowsPerBatch`` rows or a single commit."""
        store = self.topic.store
        start_commit = max(progress_dir.numbers("commit"), default=0)
        if not store.has_several_commits(self.topic.name, start_commit):
            return []
        boundaries = []
        rows_in_step = 0
        max_rows = rows_per_batch(store.spark)
        for commit_no, n_rows in store.commit_sizes(self.topic.name, start_commit):
            if rows_in_step and rows_in_step + n_rows > max_rows:
                boundaries.append(commit_no)
                rows_in_step = 0
            rows_in_step += n_rows
        return boundaries

    def note_step(self, progress_dir: Folder) -> None:
        """Save progress so restarts skip recounting these commits. Spark's checkpoint determines what has been read."""
        if self.before_commit is not None:
            (progress_dir / f"commit={self.before_commit}").make()
