"""Expressions for the seven derived features and the ``features`` array (a flow's values in canonical order)."""

from collections.abc import Callable, Iterable
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowwarden.functions.numeric import constant_array, ieee_divide_sql
from flowwarden.schema import FEATURE_INDEX, MODEL_COLUMNS

# Clamp negative durations caused by clock adjustments. Avoid ``greatest``, which would also turn nulls into 0.
_DURATION = "IF({Flow_Duration} < 0D, 0D, {Flow_Duration})"

_FORMULAS = {
    "Fwd_to_Bwd_Packet_Ratio": ieee_divide_sql(
        "{Total_Fwd_Packets}", "{Total_Backward_Packets} + 1D"
    ),
    "Fwd_to_Bwd_Byte_Ratio": ieee_divide_sql(
        "{Total_Length_of_Fwd_Packets}", "{Total_Length_of_Bwd_Packets} + 1D"
    ),
    "Avg_Fwd_Packet_Payload": ieee_divide_sql(
        "{Total_Length_of_Fwd_Packets}", "{Total_Fwd_Packets} + 1e-5D"
    ),
    "SYN_no_ACK_Indicator": "{SYN_Flag_Count} * (1D - {ACK_Flag_Count})",
    "RST_Density": ieee_divide_sql("{RST_Flag_Count}", "{Total_Fwd_Packets} + 1D"),
    "Log_Flow_Duration": f"ln({_DURATION} + 1D)",
    "Flow_Packet_Density": ieee_divide_sql(
        "{Total_Fwd_Packets} + {Total_Backward_Packets}", f"{_DURATION} + 1D"
    ),
}


def get_input_features(derived: str) -> list[str]:
    """Return the base features that a derived feature is computed from."""
    return sorted(
        {field for _, field, _, _ in Formatter().parse(_FORMULAS[derived]) if field}
    )


def element_sql(name: str) -> str:
    """Return SQL that selects the named feature from the ``features`` array."""
    return f"features[{FEATURE_INDEX[name]}]"


def get_feature(name: str) -> Column:
    """Return the named feature from the ``features`` array."""
    return F.expr(element_sql(name))


def derived_sql(derived: str, value_of: Callable[[str], str] = element_sql) -> str:
    """Return SQL for a derived feature as a 32-bit float. Infinities are preserved; null and NaN become 0."""
    formula = _FORMULAS[derived].format(
        **{name: value_of(name) for name in get_input_features(derived)}
    )
    return f"coalesce(nanvl(float({formula}), 0F), 0F) + 0F"


def feature_sql(name: str) -> str:
    """Return SQL for any model feature, given the 64 base features in the ``features`` array."""
    return derived_sql(name) if name in _FORMULAS else element_sql(name)


def from_base_columns(name: str) -> str:
    """Return SQL for any model feature, given the base features as columns."""
    return derived_sql(name, str.lower) if name in _FORMULAS else name.lower()


def array_from_exprs(expressions: Iterable[str]) -> Column:
    """Build an array column from SQL expressions or column names."""
    return F.expr(f"array({', '.join(expressions)})")


def feature_name(index: Column) -> Column:
    """Return the lowercase name of the feature at a 0-based index of the ``features`` array."""
    return F.get(constant_array(MODEL_COLUMNS, "string"), index)
