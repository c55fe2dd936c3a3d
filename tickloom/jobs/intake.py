"""Batch jobs that validate incoming data and quarantine invalid records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.log_quality import validate_ticks
from tickloom.operators.frames import validate_frames, is_valid
from tickloom.operators.messages import decode_records
from tickloom.sources.files import save_parquet


def split_frames(frames: DataFrame, output_dir: str) -> DataFrame:
    """Write each frame to ``outcome=valid`` or ``outcome=rejected`` and return all as written.

    A valid frame keeps only its data and type, a rejected one its verdict and untouched payload.
    Both folders come from one pass and one write, so each frame is in exactly one.
    """
    classified_frames = validate_frames(frames).withColumns(
        {
            "outcome": F.when(is_valid(), "valid").otherwise("rejected"),
            "type": F.when(is_valid(), F.col("type")),
            "payload": F.when(~is_valid(), F.col("payload")),
        }
    )
    return save_parquet(classified_frames, output_dir, ["outcome"])


def decode_dump(records: DataFrame, output_dir: str) -> DataFrame:
    """Write messages to ``outcome=decoded`` and the rest, as it is, to ``outcome=dead_letter``."""
    is_decoded = F.col("decoded")
    classified_records = decode_records(records).withColumns(
        {
            "outcome": F.when(is_decoded, "decoded").otherwise("dead_letter"),
            "value": F.when(~is_decoded, F.col("value")),
        }
    )
    return save_parquet(classified_records, output_dir, ["outcome"])


def split_ticks(trade_log: DataFrame, output_dir: str) -> DataFrame:
    """Write each trade whole to ``outcome=clean`` or ``outcome=rejected``, with its reason."""
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("rejected")
    return save_parquet(
        validate_ticks(trade_log).withColumn("outcome", outcome),
        output_dir,
        ["outcome"],
    )
