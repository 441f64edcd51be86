"""Expressions for encoding and validating flow labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowwarden.schema import APPROVED_LABELS, BENIGN


def attack_flag(label: Column) -> Column:
    """Return the binary target: 0 for BENIGN (case-insensitive), otherwise 1, including for unknown labels."""
    return F.when(F.upper(label) == BENIGN, 0).otherwise(1)


def is_approved(label: Column) -> Column:
    """Return whether the label is a known family. Flow meters write a raw 0x96 byte, which decodes to U+FFFD."""
    return F.translate(label, "�", "\x96").isin(*APPROVED_LABELS)
