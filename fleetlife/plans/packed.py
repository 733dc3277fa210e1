"""A bitmap-encoded integer lookup that fits twenty times as many keys into a broadcast.

Stored as a row, a unit's lifetime takes over 50 bytes, almost all for the key. Unit ids are mostly
sequential, so 64 consecutive ids share a *block*: a bitmap marks the ids that have a value, and an
array holds the values in id order, at two bytes each unless any needs a wider type. A lookup gets
the array index by counting the set bits below the id's bit, all within Spark's generated code.

Sparse ids each take a whole block and save no space, which is reflected in the measured size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, struct
from pyspark.sql.types import IntegerType, LongType

from fleetlife.functions.values import aliased_columns, unique_column_name
from fleetlife.plans.checkpoints import Materialized, materialize

_BLOCK_BITS = 6
_NARROW_BYTES = 2


@dataclass(frozen=True)
class PackedColumn:
    """One ``column`` of a table with unique ``keys``, encoded as bitmap ``blocks``."""

    blocks: DataFrame
    keys: tuple[str, ...]
    column: str

    @classmethod
    def within(
        cls, max_bytes: float, table: Materialized, keys: Sequence[str], column: str
    ) -> PackedColumn | None:
        """Pack the column if it and the last key are integers and the result fits ``max_bytes``."""
        *group_keys, id_col = keys
        dtypes = [table.rows.schema[name].dataType for name in (id_col, column)]
        if not all(isinstance(dtype, IntegerType | LongType) for dtype in dtypes):
            return None
        if table.n_rows * _NARROW_BYTES > max_bytes:
            return None

        aggregates = aliased_columns(
            present=f"bit_or(shiftleft(1L, {_bit_offset_expr(id_col)}))",
            items=f"sort_array(collect_list(struct({id_col}, {column} AS item))).item",
            is_narrow=f"every(try_cast({column} AS smallint) IS NOT NULL)",
        )
        entry_fields = aliased_columns(
            present="present",
            narrow="if(is_narrow, try_cast(items AS array<smallint>), NULL)",
            wide="if(is_narrow, NULL, items)",
        )
        blocks = materialize(
            table.rows.dropna(subset=[*keys, column])
            .groupBy(*group_keys, *aliased_columns(block=_block(id_col)))
            .agg(*aggregates)
            .select(*group_keys, "block", struct(*entry_fields).alias("entry"))
        )
        return (
            cls(blocks.rows, tuple(keys), column)
            if blocks.n_bytes <= max_bytes
            else None
        )

    def join(self, df: DataFrame) -> DataFrame:
        """Broadcast-join the column to ``df``, avoiding a shuffle. Unmatched keys get null."""
        *group_keys, id_col = self.keys
        block_col = unique_column_name(df, "_block")
        entry_col = unique_column_name(df, "_entry")
        blocks = broadcast(self.blocks.toDF(*group_keys, block_col, entry_col))
        index = f"bit_count({entry_col}.present & ~shiftleft(-1L, {_bit_offset_expr(id_col)}))"
        item = f"coalesce(get({entry_col}.narrow, {index}), get({entry_col}.wide, {index}))"
        value = f"if(bit_get({entry_col}.present, {_bit_offset_expr(id_col)}) = 1, {item}, NULL)"
        return (
            df.withColumn(block_col, expr(_block(id_col)))
            .join(blocks, [*group_keys, block_col], "left")
            .withColumn(self.column, expr(value))
            .drop(block_col, entry_col)
        )


def _block(id_col: str) -> str:
    return f"shiftright({id_col}, {_BLOCK_BITS})"


def _bit_offset_expr(id_col: str) -> str:
    return f"int({id_col} & {2**_BLOCK_BITS - 1})"
