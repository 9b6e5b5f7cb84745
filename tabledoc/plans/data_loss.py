"""Build validation rules that detect data loss from a schema change."""

import re

from pyspark.sql import functions as F

from tabledoc.functions.columns import as_column
from tabledoc.functions.temporal import MICROSECOND_DIGITS
from tabledoc.tables.constraints import Rule
from tabledoc.tables.spec import ColumnSpec, TableSpec

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def build_data_loss_rules(current: TableSpec, proposed: TableSpec) -> list[Rule]:
    """Return one rule per data loss risk in migrating from ``current`` to ``proposed``. Safe changes yield none.

    ``drop``: the column is dropped. ``null``: the column is now required. ``cut``: a string is truncated.
    ``overflow``: a number is out of range. ``round``: a number or timestamp loses precision.
    ``convert``: a value doesn't round-trip through the new type.
    """
    rules = []
    for old in current.columns:
        if old.name in proposed.names:
            rules += _column_loss_rules(old, proposed[old.name])
        else:
            rules.append(Rule("drop", old.name, as_column(old.name).isNotNull()))
    for new in proposed.columns:
        if new.name not in current.names and new.required and new.default is None:
            rules.append(Rule("null", new.name, F.lit(True)))
    return rules


def _column_loss_rules(old: ColumnSpec, new: ColumnSpec) -> list[Rule]:
    if old == new:
        return []
    value, loss_conditions = as_column(old.name), {}
    converted = new.convert(value, old.data_type)
    type_changed = old.data_type != new.data_type
    old_limits = _number_limits(old.data_type)
    new_limits = _number_limits(new.data_type)

    if new.required and not old.required:
        loss_conditions["null"] = value.isNull()
    if new.max_length is not None and (
        type_changed or old.max_length is None or new.max_length < old.max_length
    ):
        loss_conditions["cut"] = F.length(converted) > new.max_length
    if old_limits and new_limits:
        (old_max, old_scale), (new_max, new_scale) = old_limits, new_limits
        if old_max * 10**new_scale > new_max * 10**old_scale:
            loss_conditions["overflow"] = value.isNotNull() & converted.isNull()
        if new_scale < old_scale:
            loss_conditions["round"] = converted != value
    elif type_changed:
        loss_conditions["convert"] = ~converted.try_cast(old.data_type).eqNullSafe(
            value
        )
    elif _fractional_second_digits(new) < _fractional_second_digits(old):
        loss_conditions["round"] = converted != value
    return [
        Rule(kind, old.name, condition) for kind, condition in loss_conditions.items()
    ]


def _number_limits(data_type: str) -> tuple[int, int] | None:
    """Return the maximum unscaled value and the scale of an exact numeric type, or None for other types."""
    if data_type in INTEGER_BITS:
        return 2 ** (INTEGER_BITS[data_type] - 1) - 1, 0
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", data_type):
        return 10 ** int(decimal_match[1]) - 1, int(decimal_match[2])
    return None


def _fractional_second_digits(column: ColumnSpec) -> int:
    return MICROSECOND_DIGITS if column.second_digits is None else column.second_digits
