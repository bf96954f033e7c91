"""Collector job: publish the captured feed of every featured game."""

from pyspark.sql import DataFrame

from plyflow.operators.captures import build_featured_messages
from plyflow.sources.topic import publish_to_folder


def publish_featured_feeds(
    snapshots: DataFrame, captures: DataFrame, output: str
) -> DataFrame:
    """Write the messages of each poll's featured game to ``<output>/topic``, keyed by feed and in order."""
    return publish_to_folder(build_featured_messages(snapshots, captures), output)
