"""Labels and identifiers for the model registry."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    format_string,
    get,
    lit,
    regexp_extract,
    sha2,
    split,
    substring,
)

# Formats for a training run's label (project, segment, start time) and its timestamp.
RUN_LABEL_FORMAT = "%s cluster: %s Time: %s"
RUN_LABEL_TIME_FORMAT = "%y-%m-%d %H:%M:%S"

SEGMENT_PATTERN = r"^ *([0-9]{1,9}) *\z"
ID_LENGTH = 24


def parse_segment_number(text: Column) -> Column:
    """Parse a 1- to 9-digit segment number, allowing surrounding spaces. Return null if invalid."""
    return regexp_extract(text, SEGMENT_PATTERN, 1).try_cast("int")


def format_run_label(project: str, segment: Column, started_at: datetime) -> Column:
    """Build the label for a segment's training run."""
    start_time = lit(started_at.strftime(RUN_LABEL_TIME_FORMAT))
    return format_string(RUN_LABEL_FORMAT, lit(project), segment, start_time)


def extract_label_segment(label: Column) -> Column:
    """Extract the segment (third space-separated token) from a run label, or null if absent."""
    return get(split(label, " "), 2)


def model_uri(root: str, project_id: Column, model_id: Column) -> Column:
    """Build a model URI of the form ``root/project_id/model_id``."""
    return concat_ws("/", lit(root), project_id, model_id)


def deterministic_id(*parts: Column) -> Column:
    """Hash ``parts`` into a hexadecimal ID that is stable across task retries."""
    return substring(sha2(concat_ws("/", *parts), 256), 1, ID_LENGTH)
